"""Personal data, secrets, tokens and chat formatting: exact answers and round trips.

All numbers, addresses, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import io
import os
import random
import tarfile
import urllib.parse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harvestry.llm import chat_format, personal_data, secret_scan
from harvestry.llm.bpe import BytePairEncoder, BytePairVocabulary, TokenTexts


def vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def kinds(text: str) -> list[tuple[str, str]]:
    return [(s.kind, text[s.start:s.end]) for s in personal_data.find_personal_data(text)]


def test_personal_data():
    assert kinds("write a.b@mail.example.com, or x@y") == [("email", "a.b@mail.example.com")]
    assert kinds("10.0.0.255 and 10.0.0.256") == [("ip", "10.0.0.255")]
    assert kinds("card 4111 1111 1111 1111, not 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert kinds("+1 (017) 555-7713, +1 23") == [("phone", "+1 (017) 555-7713")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds("IBAN GB82 WEST 1234 5698 7654 32.")
    assert kinds("SSN 078-05-1120") == [("national_id", "078-05-1120")]
    assert kinds("078-05-1120 is my SSN") == kinds("| 078-05-1120 | social security |") == [("national_id", "078-05-1120")]
    assert kinds("part 078-05-1120") == []
    assert kinds("a@b.c_x@d.e") == [("email", "a@b.c"), ("email", "_x@d.e")]


@pytest.mark.parametrize("after", [" Thanks", " COBADEFFXXX", " 2024", " A", " GB82 WEST 1234 5698 7654 32", ""])
@pytest.mark.parametrize("iban", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"])
def test_iban_before_other_words(iban, after):
    assert ("iban", iban) in kinds(f"REF AB12 {iban}{after}")
    assert ("iban", iban) not in kinds(f"{iban}X{after}")


def test_masking_keeps_rows(spark):
    rows = spark.createDataFrame([(1, "to a@b.example"), (1, "to a@b.example"), (2, None), (3, "")],
                                 "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(rows).orderBy("doc_id").collect()]
    assert masked == ["to [EMAIL]", "to [EMAIL]", None, ""]
    assert personal_data.mask_personal_data(rows.limit(0)).count() == 0


SECRET = 'token = "04dbebab91ab85687d33eeaaf9ac699e"'


@pytest.mark.parametrize("wrap", [
    lambda s: s,
    urllib.parse.quote,
    lambda s: urllib.parse.quote(urllib.parse.quote(s)),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode(), mtime=0)).decode(),
    lambda s: urllib.parse.quote(base64.b64encode(base64.b64encode(s.encode())).decode()),
])
def test_secrets_below_layers(wrap):
    text = f"see {wrap(SECRET)} there"
    spans = {(s.start, s.end) for s in secret_scan.find_secrets(text) if s.kind == "assign"}
    # The closing quote, six characters when escaped, is not part of the find.
    assert any(start == 4 and end >= len(text) - len(" there") - 6 for start, end in spans)


@pytest.mark.parametrize("width", [20, 64, 76])
@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("frame", ["{}", "see this:\n{}\nthere", "-----BEGIN CERTIFICATE-----\n{}\n-----END CERTIFICATE-----"])
@pytest.mark.parametrize("line_break", ["\n", "\r\n  "])
def test_secrets_in_wrapped_base64(width, packed, frame, line_break):
    choose = random.Random(4)
    plain = "".join(choose.choices("abcdefgh ", k=300)) + SECRET + " and more"
    data = gzip.compress(plain.encode(), mtime=0) if packed else plain.encode()
    run = base64.b64encode(data).decode()
    block = line_break.join(run[i:i + width] for i in range(0, len(run), width))
    text = frame.format(block)
    start = text.index(block)
    spans = [(s.start, s.end) for s in secret_scan.find_secrets(text) if s.kind == "assign"]
    assert any(a <= start and b >= start + len(block) for a, b in spans)


def test_first_line_of_wrapped_base64_after_other_text():
    run = base64.b64encode(f"a note: {SECRET}".encode()).decode()
    for first in (8, 20, 44):
        assert secret_scan.find_secrets(f"payload: {run[:first]}\n {run[first:]}")


def archive(text: str) -> bytes:
    file = io.BytesIO()
    with tarfile.open(fileobj=file, mode="w:gz") as tar:
        entry = tarfile.TarInfo("settings.ini")
        entry.size = len(text)
        tar.addfile(entry, io.BytesIO(text.encode()))
    return file.getvalue()


@pytest.mark.parametrize("data", [
    archive(SECRET), SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be"),
    b"\xff\x00\x01" + SECRET.encode() + b"\x00\xfe", b"\x07token=12345678\x00",
    b"\xff\x00" + base64.b64encode(SECRET.encode()) + b"\x00",
])
def test_secrets_among_unreadable_bytes(data):
    run = base64.b64encode(data).decode()
    assert ("assign", 4, 4 + len(run)) in {s[:3] for s in secret_scan.find_secrets(f"see {run} there")}


def test_cycles_and_long_texts_end():
    for text in ("%25" * 10_000, "A" * 200_000, "\\u0025" * 5_000, "token" + " " * 100_000):
        secret_scan.find_secrets(text)
        personal_data.find_personal_data(text)


def test_thousands_of_layers():
    # Made up for the test: an equals sign escaped 3000 times over.
    text = "so token%" + "25" * 3000 + "3D" + "abcdefgh12345678 there"
    assert ("assign", 3, len(text) - len(" there")) in {s[:3] for s in secret_scan.find_secrets(text)}


def test_files_of_several_members():
    data = b"".join(gzip.compress(part, mtime=0) for part in (b"first part, ", b"then ", SECRET.encode()))
    run = base64.b64encode(data).decode()
    assert ("assign", 4, 4 + len(run)) in {s[:3] for s in secret_scan.find_secrets(f"see {run} there")}


def test_encoding_equals_the_library():
    path = vocabulary_path()
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    ours, texts = BytePairVocabulary(vocabulary), TokenTexts(vocabulary)
    library = Tokenizer.from_file(path)
    choose = random.Random(1)
    signs = "aabbcdeehitns  '\n\t\x1c\x85 é—中🙂𝐀123.,"
    for i in range(3000):
        text = "".join(choose.choice(signs) for _ in range(choose.randrange(60)))
        text += ["", "<|endoftext|>", "a" * 50, " " * 9][i % 4]
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert texts.decode(ids, np.array([len(ids)]))[0].as_py() == text


def test_token_columns(spark):
    encoder = BytePairEncoder(spark, vocabulary_path())
    rows = spark.createDataFrame([(0, "été, it's"), (1, None), (2, ""), (3, "x" * 300_000)], "id int, text string")
    out = rows.withColumn("ids", encoder.encode("text")).withColumn("back", encoder.decode("ids"))
    assert out.filter("text IS DISTINCT FROM back").count() == 0
    assert out.filter("ids IS NULL").count() == 1


def test_markup_is_reversible():
    choose = random.Random(3)
    parts = [*chat_format.CONTROLS, "<", "\\", "|im_end|>", "/s>", "a", "\n", "<\\/s>"]
    for _ in range(3000):
        turns = [(choose.choice(["user", "assistant", "a\nb", "x\\n"]),
                  "".join(choose.choice(parts) for _ in range(choose.randrange(8)))) for _ in range(4)]
        out = chat_format.lay_out(turns, chat_format.chat_markup)
        assert chat_format.read_markup(out.text) == turns
        assert [chat_format.unescaped(out.text[a:b]) for a, b in out.contents] == [t for _, t in turns]
        assert not out.rewrites_history


def test_rewritten_history_is_marked():
    def only_last_in_full(turns):
        return "".join(f"[{role}]{text if i == len(turns) - 1 else text[:1]}\n" for i, (role, text) in enumerate(turns))

    out = chat_format.lay_out([("u", "hello"), ("a", "yes")], only_last_in_full)
    assert out.rewrites_history
    assert [out.text[a:b] for a, b in out.contents] == ["h", "yes"]


def test_conversations(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "</s>"), (1, 0, "user", None), (1, 2, None, "x"), (2, None, "user", "")],
                                 "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(rows).select(
        "conv_id", chat_format.turns_of("text").alias("turns"), chat_format.loss_text().alias("learnt")).orderBy("conv_id")
    first, second = out.collect()
    assert [tuple(t) for t in first.turns] == [("user", ""), ("assistant", "</s>"), ("", "x")]
    assert first.learnt == "</s>" and second.learnt == ""
    assert out.filter(F.size("turns") == 0).count() == 0
