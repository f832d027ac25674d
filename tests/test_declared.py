"""Tests for user-defined gauges declared in a TOML file."""

from fleetpulse.cli import main
from fleetpulse.plans.declared import publish_declared
from fleetpulse.plans.refresh import refresh_reports
from tests.support import (
    AS_OF,
    make_df,
    append_to_table,
    collect_sorted_rows,
    make_warehouse,
)

VALID_DECLARATIONS = """
[exports.disk]
labels = ["instance", "today", "note"]
gauges = ["users"]
query = '''
SELECT instance, date(:as_of) AS today, '{x}' AS note, count(*) AS users
FROM low_disk_users JOIN urls USING (partner_name) GROUP BY ALL; '''
"""
INVALID_DECLARATIONS = """
[exports]
typo = { query = "SELEC 1", gauges = ["n"] }
unstored = { query = "SELECT count(*) AS n FROM last_sync", gauges = ["n"] }
lacking = { query = "SELECT 1 AS m", gauges = ["n"] }
midway = { query = "SELECT raise_error(url) AS n FROM urls", gauges = ["n"] }
writer = { query = "DROP TABLE urls", gauges = ["n"] }
roleless = { query = "SELECT 1 AS n" }
"two words" = { query = "SELECT 1 AS n", gauges = ["n"] }
"""


def test_invalid_declarations_are_reported_without_blocking_valid_ones(spark, tmp_path):
    append_to_table(tmp_path, "urls", [(1, "https://a.example", "p", None, False, 1)])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    config_path = tmp_path / "exports.toml"
    report_df = make_df(spark, "partner_name string", [("p",), ("p",)])
    warehouse.table("fleet_report_low_disk_users").replace(report_df)
    config_path.write_text(INVALID_DECLARATIONS + VALID_DECLARATIONS)
    result = publish_declared(warehouse, config_path, AS_OF)
    labels = 'note="{x}",today="2024-01-31"'
    assert collect_sorted_rows(result.samples) == [
        ("disk_users", None, "a.example", labels, 2.0)
    ]
    assert len(result.failures) == 7
    assert result.failures["lacking"] == "its query gives no column n"

    config_path.write_text("")
    publish_declared(warehouse, config_path, AS_OF)
    assert warehouse.read("declared_samples").isEmpty()


def test_cli_publishes_declared_gauge_alongside_builtin_gauges(spark, fleets, tmp_path):
    warehouse = make_warehouse(spark, fleets["tiny"], tmp_path)
    refresh_reports(warehouse, AS_OF)
    (tmp_path / "exports.toml").write_text(VALID_DECLARATIONS)
    options = [
        "--source",
        fleets["tiny"],
        "--warehouse",
        warehouse.root,
        "--as-of",
        str(AS_OF),
    ]
    assert main(["publish", *options, "--exports", str(tmp_path / "exports.toml")]) == 0
    samples_df = warehouse.read("gauge_samples").union(
        warehouse.read("declared_samples")
    )
    assert samples_df.select("metric").distinct().count() == 27
