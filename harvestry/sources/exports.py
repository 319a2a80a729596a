"""JSON-lines exports of stored collections (one document per line).

Exports come from a document store: the id is wrapped as ``{"_id": {"$oid":
...}}``, keys may be missing, and the same field is a number in one document
and a string in another. Lines are read as text and parsed with a declared
schema in which every leaf that varies in type is a string (Spark's JSON
reader keeps a number's text for a string field). Lines that are not a JSON
object are set aside with the reason instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OID = _struct(("$oid", S))

# An advisory document as the feed extractors stored it.
ADVISORY_EXPORT = _struct(
    ("_id", OID), ("uuid", S), ("is_ics", T.BooleanType()),
    ("vulnerability", _struct(
        ("cve", S), ("cnvd", S), ("cnnvd", S), ("vulName", S), ("vulType", S),
        ("threadTypy", S), ("threadType", S), ("releaseTime", S), ("updataTime", S),
        ("vulDescription", S), ("vulAdvisory", T.ArrayType(S)), ("refWebsite", T.ArrayType(S)))),
    ("product", T.ArrayType(_struct(
        ("vendor", S), ("pro", T.ArrayType(_struct(("name", S), ("version", S),
                                                    ("classify", S), ("type", S))))))),
    ("CVSS", _struct(("confImpact", S), ("integImpact", S), ("availImpact", S),
                     ("accessComplexity", S), ("accessVector", S), ("authentication", S),
                     ("cvssBaseScore", S), ("riskLevel", S))))


def read_export(spark: SparkSession, path: str, schema: T.StructType
                ) -> tuple[DataFrame, DataFrame]:
    """Parse the JSON lines at ``path`` with ``schema``.

    Returns (documents with their source ``file`` and ``_id.$oid``
    unwrapped into ``oid``, rejects (file, reason, text)). Blank lines are
    skipped.
    """
    return parse_documents(spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("text")), schema)


def parse_documents(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Documents and rejects of export lines that are already in a table: ``text`` and one column naming the line."""
    name = next(c for c in lines.columns if c != "text")
    lines = lines.filter(F.trim("text") != "")
    obj = F.try_parse_json("text")
    is_object = F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
    checked = lines.withColumn("ok", obj.isNotNull() & is_object)
    rejects = (checked.filter(~F.col("ok"))
               .select(name, F.lit("not a JSON object").alias("reason"), "text"))
    docs = (checked.filter("ok")
            .select(name, F.from_json("text", schema).alias("d"))
            .select(name, "d.*"))
    if "_id" in schema.fieldNames():
        docs = docs.withColumn("oid", F.col("_id.$oid")).drop("_id")
    return docs, rejects


def advisories_from_export(docs: DataFrame) -> DataFrame:
    """Stored advisory documents in the flat feed layout (two spellings of threat type merged)."""
    v = F.col("vulnerability")
    c = F.col("CVSS")
    return docs.select(
        F.col("oid").alias("record_id"), v["cve"].alias("cve"), v["cnvd"].alias("cnvd"),
        v["cnnvd"].alias("cnnvd"), "is_ics", v["vulName"].alias("name"),
        v["vulType"].alias("vul_type"),
        F.coalesce(v["threadType"], v["threadTypy"]).alias("threat_type"),
        v["releaseTime"].alias("released"), v["updataTime"].alias("updated"),
        v["vulDescription"].alias("description"),
        F.coalesce(v["vulAdvisory"], F.array().cast("array<string>")).alias("advice"),
        F.coalesce(v["refWebsite"], F.array().cast("array<string>")).alias("refs"),
        F.col("product").alias("products"),
        F.when(c.isNotNull(), F.struct(
            c["cvssBaseScore"].alias("base_score"), c["riskLevel"].alias("severity"),
            c["accessVector"].alias("access_vector"),
            c["accessComplexity"].alias("access_complexity"),
            c["authentication"].alias("authentication"), c["confImpact"].alias("conf_impact"),
            c["integImpact"].alias("integ_impact"), c["availImpact"].alias("avail_impact")))
        .alias("cvss"))
