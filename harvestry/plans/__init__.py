"""Jobs: functions of a session and a folder of input tables."""
