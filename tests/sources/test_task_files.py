from pyspark.sql.functions import col

from trialtide.sources import files
from trialtide.sources.scratch import TaskReader, materialize


def test_task_reader_yields_all_rows_in_bounded_batches_and_is_reiterable(spark):
    reader = TaskReader(materialize(spark.range(0, 100, 1, 3)), batch_rows=8)
    for _ in range(2):
        batches = [batch["id"].to_pylist() for batch in reader]
        assert max(map(len, batches)) == 8 and sorted(sum(batches, [])) == list(
            range(100)
        )
    assert list(TaskReader(materialize(spark.range(0)), batch_rows=8)) == []


def test_partitioned_scratch_table_preserves_schema_and_rows(spark):
    df = spark.range(9).withColumn("third", col("id") % 3)
    scratch_df = materialize(df, "third")
    assert (
        scratch_df.dtypes == df.dtypes and sorted(scratch_df.collect()) == df.collect()
    )
    assert all("/third=" in path for path in scratch_df.inputFiles())


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    output_dir = tmp_path / "a run [1]"
    files.make_new_folder(spark, str(output_dir))
    file_system, location = files.resolve_worker_filesystem(spark, str(output_dir))
    for content in (b"first", b"second"):
        files.write_atomic_if_absent(file_system, f"{location}/part.gz", content)
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == {
        "part.gz": b"first"
    }
