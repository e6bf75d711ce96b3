from lakeshore.cli import main
from lakeshore.plans import customers_sql
from lakeshore.plans.catalog import get_named_queries
from tests.support import assert_matches_sql, collect_tuples


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines[1::2])


def test_query_writes_result(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "current_customers", "--data", odd_data, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), customers_sql.CURRENT_CUSTOMERS, odd_data
    )


def test_index_is_idempotent_per_load_time_and_search_returns_latest(
    house, tmp_path, capsys
):
    manuals_dir = tmp_path / "manuals"
    manuals_dir.mkdir()
    (manuals_dir / "pump.txt").write_text("Prime the pump.")
    (manuals_dir / "lamp.txt").write_text("Change the bulb.")
    root_args = ["--root", house.root.uri]
    for _ in range(2):
        main(
            [
                "index",
                *root_args,
                "--documents",
                str(manuals_dir),
                "--load-time",
                "2026-01-01T00:00Z",
            ]
        )
    assert house.loaded_vectors.read().count() == 2

    (manuals_dir / "lamp.txt").write_text("Unscrew the bulb.")
    main(["index", *root_args, "--documents", str(manuals_dir)])

    main(["search", *root_args, "--top", "1", "Which bulb?"])
    stdout = capsys.readouterr().out
    assert "lamp.txt_chunk_0" in stdout and "pump" not in stdout
    assert "Unscrew" in stdout and house.loaded_vectors.read().count() == 2


def test_load_drops_writes_landed_files_to_items_table(house, tmp_path):
    sender_dir = tmp_path / "landing" / "north"
    sender_dir.mkdir(parents=True)
    sale_json = '{"transaction_id": "T1", "event_ts": "2025-11-01T10:00:00", "customer_id": "C1"}'
    (sender_dir / "a.json").write_text(sale_json)
    main(["load-drops", "--root", house.root.uri, "--landing", str(sender_dir.parent)])
    assert collect_tuples(house.items.read(), "transaction_id") == [("T1",)]


def test_nightly_populates_new_tables_queryable_by_sql(house, odd_data, capsys):
    root_args = ["--root", house.root.uri]
    main(["create-tables", *root_args])
    assert house.sales.version().number == 1
    main(["nightly", *root_args, "--data", odd_data])
    main(
        [
            "sql",
            *root_args,
            "SELECT 'sold ' || count(*) FROM fact_sales HAVING count(*) > 0",
        ]
    )
    assert f"sold {house.sales.read().count()}|" in capsys.readouterr().out
