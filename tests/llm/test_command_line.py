from shelfrank.llm.__main__ import main
from shelfrank.sources.tables import read_table


def test_runs_query_by_name_and_writes_output(spark, tiny_dir, tmp_path):
    main(["secret_scan", "--data", tiny_dir, "--output", str(tmp_path)])
    assert (
        read_table(spark, str(tmp_path), "secret_scan").count()
        == read_table(spark, tiny_dir, "documents").count()
    )
