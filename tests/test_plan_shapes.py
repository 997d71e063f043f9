"""Physical plans keep their shape: no shuffle or Python evaluation in
encode -> score, filters and column pruning reach the Parquet scan."""
from examflow.plans import exams, records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encode_and_score_are_one_narrow_stage(spark, tables_dir):
    for df in (exams.encode_exam_records(spark, tables_dir), records.score_raw_exams(spark, tables_dir),
               records.score_with_coefficients(spark, tables_dir)):
        p = plan(df)
        assert "Exchange" not in p and "EvalPython" not in p and "ArrowEval" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_scan_reads_only_needed_columns(spark, tables_dir):
    p = plan(records.score_raw_exams(spark, tables_dir))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "site" not in read_schema and "exam_id" in read_schema


def test_filters_reach_the_scan(spark, tables_dir):
    p = plan(records.holdout_accuracy(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(target), GreaterThanOrEqual(target,0)]" in p
