"""Plan shapes that the jobs rely on to scale."""

from alertwise.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_duplicates_use_hash_aggregation(spark, sf001):
    plan = _plan(jobs.duplicate_payloads(spark, sf001))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") >= 4


def test_offset_gaps_shuffle_data_once(spark, sf001):
    df = jobs.offset_gaps(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    # One shuffle by (partition, block) feeds the de-duplication and the block
    # window; the block-edge branch reuses it instead of shuffling again.
    assert "ReusedExchange" in final
    assert "Window" in final


def test_archive_reader_checks_files_in_one_aggregate(spark, sf001):
    plan = _plan(jobs.load_alert_archive(spark, sf001))
    assert plan.count("ObjectHashAggregate") == 2  # partial and final, one aggregation
    assert "Generate inline" in plan


def test_population_views_are_single_aggregations(spark, sf001):
    for job in (jobs.threshold_sweep, jobs.rule_hit_counts, jobs.field_type_errors):
        plan = _plan(job(spark, sf001))
        assert plan.count("HashAggregate") == 2, job.__name__
        assert "Python" not in plan


def test_folder_parse_splits_each_file_once(spark, tmp_path):
    from alertwise.sources.archive import folder_files, parse_alert_files

    folder = tmp_path / "alerts.csv"
    folder.mkdir()
    # A small archive file made up for the test.
    (folder / "part-0.csv").write_text('tx_id,store\nTX1,"a,b"\nTX2,c\n', encoding="utf-8")
    df = parse_alert_files(folder_files(spark, str(folder)))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # One split into records, one tokenisation of the data records and one of the
    # header (for its field count, and for its names): nothing re-split per record.
    assert optimized.count("regexp_extract_all") <= 4
    assert sorted(r.tx_id for r in df.collect()) == ["TX1", "TX2"]
