"""The school domain: raw exports of a university-entrance prep school (teachers, students,
course offerings, enrolments, entrance-exam approvals, mock exams and results, classes and
attendance) curated and analysed with the generic operators of this package.

Every public query is a function ``(spark, source_dir) -> DataFrame`` that reads the raw tables
under ``source_dir`` (``<dir>/<table>.parquet``, a file or a folder of files) and builds its
result lazily, so Catalyst prunes columns and pushes filters into the scans."""
