"""Tests for incrementally merging landed files into a stored star schema."""

import os
from datetime import datetime

import pytest

from starcart import tables
from starcart.cli import main
from starcart.operators import star
from starcart.plans import live_star
from starcart.plans.live_star import IncrementalStarSchema
from starcart.shop import Shop
from starcart.sources.landed import read_drops
from starcart.sources.layers import read_layer, replace_layer
from tests.support import assert_rows, write_export


def write_landed_file(
    folder, drop: str, mtime: int, spec: tables.TableSpec, records: str, header=None
) -> None:
    path = folder / drop / spec.file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"{header or ','.join(spec.columns)}\n{records}")
    os.utime(path, (mtime, mtime))


def test_merge_keeps_latest_file_per_key_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    orders = [
        ("kept", "ann", "old", "2020"),
        ("moved", "ann", "old", "2022"),
        ("lone", "bo"),
    ]
    export = write_export(
        tmp_path / "export",
        shop_orders=[dict(zip(tables.ORDERS.columns, order)) for order in orders],
        shop_geolocation=[{"geolocation_lat": "0", "geolocation_lng": "NaN"}] * 3,
    )
    output_dir = str(tmp_path / "output")
    drops_dir = tmp_path / "drops"
    processed = star.build_processed(Shop(spark, export).raw_tables())
    replace_layer(spark, star.build_star(processed), output_dir)
    records = "moved,cy,new,2023\n" * 2 + "lone,cy\n,cy,keyless,2024"
    write_landed_file(drops_dir, "later", 2000, tables.ORDERS, records)
    write_landed_file(drops_dir, "later", 2000, tables.GEOLOCATION, ",-0.0,nan")
    write_landed_file(
        drops_dir,
        "later",
        2000,
        tables.SELLERS,
        "s1",
        header="seller_id,seller_city,seller_state",
    )
    star_schema = IncrementalStarSchema(spark, str(tmp_path / "star"))
    assert (
        main(
            [
                "merge-drops",
                str(drops_dir),
                star_schema.folder,
                "--start-from",
                output_dir,
            ]
        )
        == 0
    )
    write_landed_file(
        drops_dir,
        "sooner",
        1000,
        tables.ORDERS,
        "moved,ann,stale,2024\nfresh,,new,2021",
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(live_star, "changed_dates", None)
        star_schema.merge(read_drops(spark, str(drops_dir)))
    assert star_schema.read("fact_orders").filter("order_id = 'fresh'").isEmpty()
    assert (
        main(
            ["merge-drops", str(drops_dir), star_schema.folder, "--publish", output_dir]
        )
        == 0
    )

    published = read_layer(spark, output_dir)
    assert_rows(
        published["fact_orders"]["order_id", "order_status"],
        [
            ("kept", "old"),
            ("moved", "new"),
            ("moved", "new"),
            ("lone", None),
            ("fresh", "new"),
        ],
    )
    last_order_years = {"ann": 2020, "cy": 2023, None: 2021}
    expected = [
        (account, datetime(year, 1, 1)) for account, year in last_order_years.items()
    ]
    assert_rows(published["dim_last_order_date"], expected)
    assert (published["dim_geolocation"].count(), published["dim_sellers"].count()) == (
        1,
        0,
    )
    rejected_file = ("later/shop_sellers_dataset.csv", "seller_zip_code_prefix")
    assert_rows(star_schema.refused_files(), [rejected_file])
