"""Jobs see what landed since their last call in the same session."""

import datetime as dt

from lakegate.functions.expressions import spark_identifier
from lakegate.operators import uploads
from lakegate.plans import workflow
from lakegate.sources import catalog

DAY = dt.datetime(2026, 3, 1)


def _land(spark, folder, file_id, text, key="city-data/CityData.csv"):
    """Append one made-up upload and its lines to the two landing tables."""
    lines = [(file_id, key, i + 1, line) for i, line in enumerate(text.split("\n"))]
    spark.createDataFrame(lines, "file_id long, object_key string, line_no int, text string").write.mode("append").parquet(f"{folder}/lines")
    spark.createDataFrame(
        [(file_id, "geo-lake-raw", key, DAY + dt.timedelta(days=file_id), "0" * 32)],
        "file_id long, bucket string, object_key string, uploaded_at timestamp, etag string",
    ).write.mode("append").parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files"), spark.read.parquet(f"{folder}/lines")


def test_an_upload_added_between_calls_is_seen(spark, workdir):
    _, lines = _land(spark, workdir, 1, "id,country,city\n1,France,Lyon")
    assert {r.file_id for r in uploads.upload_schemas(lines).collect()} == {1}
    files, lines = _land(spark, workdir, 2, 'id,country,city\n2,Spain,"Le\non"')
    assert {r.file_id for r in uploads.upload_schemas(lines).collect()} == {1, 2}
    assert {r.file_id: r.record_count for r in uploads.file_layouts(files, lines).collect()}[2] == 1


def test_an_unnamed_column_is_checked(spark, workdir):
    files, lines = _land(spark, workdir, 1, "id,,city\n1,,Lyon")
    row = uploads.quality_gate_by_file(files, lines).first()
    assert not row.passed and row.failed_columns == [None]


def test_saved_query_follows_a_second_clean_job(spark, workdir):
    cfg = workflow.WorkflowConfig(zone_root=f"{workdir}/zone", database="follow-db")
    files, lines = _land(spark, workdir, 1, "id,country,state,city\n1,France,,Lyon")
    workflow.clean_job(files, lines, cfg)
    saved = workflow.register_processed(spark, cfg)
    assert [r.city for r in spark.table(saved).collect()] == ["Lyon"]
    files, lines = _land(spark, workdir, 2, "id,country,state,city\n2,Spain,,Leon")
    workflow.clean_job(files, lines, cfg)
    assert [r.city for r in spark.table(saved).collect()] == ["Leon"]


def test_refresh_checks_every_column_of_the_snapshot(spark, workdir):
    cfg = workflow.WorkflowConfig(zone_root=f"{workdir}/zone", database="refresh-db")
    files, lines = _land(spark, workdir, 1, "id,country,state,city,population\n1,France,,Lyon,")
    result = workflow.full_refresh(files, lines, cfg)
    assert result.failed_stage == "quality_job" and "population" in str(result.error)


def test_dotted_capital_i_is_one_character(spark):
    df = spark.createDataFrame([("İx-1",)], "name string")
    assert df.select(spark_identifier(df.name)).first()[0] == "ix_1" == catalog.normalize_name("İx-1")


def test_declared_types_keep_their_case(spark):
    columns = "column_name string, data_type string"
    declared = spark.createDataFrame([("id", "STRING"), ("city", "STRING")], columns)
    found = spark.createDataFrame([("id", "bigint"), ("city", "string")], columns)
    assert [tuple(r) for r in uploads.compare_columns(declared, found).collect()] == [("id", "retyped", "STRING", "bigint")]
