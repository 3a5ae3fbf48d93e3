import uuid

from pyspark.sql.functions import col, concat, lit

from loadbay.operators.field_profiles import profile_columns
from loadbay.sources.exports import Exports
from tests.build import make_export_lines, exports


def collect_profiles(source: Exports) -> dict[tuple[int, str], tuple]:
    return {tuple(row[:2]): tuple(row[2:]) for row in profile_columns(source).collect()}


def test_does_not_double_count_values_in_large_file(spark):
    quantities = ["None", "", "x", "1\\2", "12"]
    body = [f"p{n % 7000},{quantities[n % 5]},None" for n in range(10_000)]
    header = ("Part,Qty,Label", "String,Integer,String")
    files = {
        "long.csv": make_export_lines(*header, *body, "too,short"),
        "short.csv": make_export_lines(*header, "p1,7,", "p1,x,None"),
        "empty.csv": make_export_lines("Part", "String"),
    }
    assert collect_profiles(exports(spark, files)) == {
        (1, "part"): (10_000, 0, 0, 0, 7000, 5),
        (1, "qty"): (10_000, 2000, 2000, 4000, 3, 2),
        (1, "label"): (10_000, 10_000, 0, 0, 0, None),
        (2, "part"): (2, 0, 0, 0, 1, 2),
        (2, "qty"): (2, 0, 0, 1, 2, 1),
        (2, "label"): (2, 1, 1, 0, 1, 0),
        (3, "part"): (0, 0, 0, 0, 0, None),
    }


def test_task_count_scales_past_session_partitions_for_many_fields(spark):
    num_columns, num_rows = 100, 120_000
    names = [f"c{i}" for i in range(num_columns)]
    header = exports(
        spark,
        {
            "wide.csv": make_export_lines(
                ",".join(names), ",".join(["String"] * num_columns)
            )
        },
    )
    body_df = spark.range(6, 6 + num_rows, numPartitions=2).select(
        lit(1).cast("bigint"),
        "id",
        concat(col("id").cast("string"), lit("," * (num_columns - 1))),
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = collect_profiles(
            Exports(header.files, header.lines.coalesce(1).union(body_df))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    empty_columns = {(1, name): (num_rows, 0, num_rows, 0, 1, 0) for name in names[1:]}
    assert actual == {(1, "c0"): (num_rows, 0, 0, 0, num_rows, 6), **empty_columns}

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    max_tasks = max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    assert max_tasks > max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
