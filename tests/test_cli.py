"""Tests for the command-line interface."""

from shelfmark.cli import main
from shelfmark.plans.snapshots import read_stored_catalog
from tests.support import bag, edit, product, quote, stock, variant, write_tables


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "plan_repricing               Choose each store's price changes"
        in capsys.readouterr().out
    )


def test_reprice_publish_and_run(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        crawl_quotes=[quote("book1", "10"), quote("book2", "10")],
        inventory_rows=[stock(1, 20, 3), stock(2, 19, 3)],
        catalog_products=[
            product(1, variant(1), variant(3)),
            product(2, variant(2, 19), variant(4)),
        ],
    )
    commands = {
        "reprice": [
            "reprice",
            "--stores",
            "AA",
            "--day",
            "2024-03-01",
            "--gap-threshold",
            "4.5",
            "--drop-limit",
            "-9",
        ],
        "publish": ["publish", "--end-page", "1"],
        "normalize_isbns": ["run", "normalize_isbns"],
    }
    for name, command in commands.items():
        main([*command, "--data", data_dir, "--out", str(tmp_path / name)])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "2",
        "4",
    ]
    repriced_df = spark.read.parquet(str(tmp_path / "reprice/results/reprice"))
    assert list(bag(repriced_df, "variant_id", "new_price")) == [(2, 24)]


def test_imports_catalog_and_edits_only_selected_store(
    spark, tmp_path, capsys, out_dir
):
    requests = [
        edit(1, "delete_product", product_id=1),
        edit(2, "delete_product", product_id=2, store="BB"),
    ]
    data_dir = write_tables(
        tmp_path,
        catalog_products=[product(1), product(2, store="BB")],
        edit_requests=requests,
    )
    for command in (["import-catalog"], ["run", "delete_products", "--stores", "BB"]):
        main([*command, "--data", data_dir, "--out", out_dir])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "0",
    ]
    assert bag(read_stored_catalog(spark, out_dir), "id") == {(1,): 1}
