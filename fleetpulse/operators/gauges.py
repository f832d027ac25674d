"""Convert report rows into labelled gauge samples for a metrics system."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import EXPORT_DAYS, first_full_day

INSTANCE_LABELS = ("partner_name", "instance")
SERIES_KEY = ("metric", *INSTANCE_LABELS, "labels")

LABEL = "label"
GAUGE = "gauge"

# Escape sequences for label values. The backslash must come first to avoid double escaping.
_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def instance_label() -> Column:
    """Derive the `instance` label from `url` by removing `https://`."""
    return F.replace(F.col("url"), F.lit("https://")).alias("instance")


def label_instances(report: DataFrame, urls: DataFrame) -> DataFrame:
    """Join each row to every URL of its partner, adding that URL as `instance`."""
    return report.join(urls.select("partner_name", instance_label()), "partner_name")


@dataclass(frozen=True)
class Export:
    """Definition of a metric family: its source report, transformations and column roles.

    The rows of `report` are processed in order: apply the column mapping in `rename`, filter the
    `recent` date column to the export lookback window, apply `summarise`, add instance labels,
    and apply `reshape`. `roles` maps each output column to LABEL or GAUGE. In `order`, a leading
    minus means descending. `merge` aggregates distinct rows that map to the same series: counts
    are summed, while a level such as free storage needs its worst value.
    """

    prefix: str
    report: str
    roles: dict[str, str]
    rename: dict[str, str] | None = None
    recent: str | None = None
    summarise: Callable[[DataFrame], DataFrame] | None = None
    reshape: Callable[[DataFrame, datetime], DataFrame] | None = None
    order: Sequence[str] = ()
    merge: Callable[[str], Column] = F.sum

    def columns(self, role: str) -> list[str]:
        """Return the names of the columns with the given `role`."""
        return [name for name, column_role in self.roles.items() if column_role == role]

    def table(self, report: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
        """Return the export in wide format, one column per label and gauge, sorted by `order`."""
        df = self._rows(report, urls, as_of)
        order = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]
        # Also sort by the remaining columns to spread a skewed sort key across partitions.
        return df.orderBy(*order, *df.columns) if order else df

    def samples(self, report: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
        """Return the export in long format: `metric, partner_name, instance, labels, value`."""
        df = self._rows(report, urls, as_of)
        return gauge_samples(df, self.prefix, self.columns(LABEL), self.columns(GAUGE))

    def series(self, report: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
        """Return one sample per series, as collectors require.

        Exact duplicate rows are dropped. Distinct rows whose labels serialise identically, such as
        a null and an empty title, are aggregated with `merge`.
        """
        df = self._rows(report, urls, as_of).distinct()
        samples = gauge_samples(
            df, self.prefix, self.columns(LABEL), self.columns(GAUGE)
        )
        return samples.groupBy(*SERIES_KEY).agg(self.merge("value").alias("value"))

    def _rows(self, report: DataFrame, urls: DataFrame, as_of: datetime) -> DataFrame:
        df = report.withColumnsRenamed(self.rename) if self.rename else report
        if self.recent:
            df = df.filter(F.col(self.recent) >= first_full_day(as_of, EXPORT_DAYS))
        df = label_instances(self.summarise(df) if self.summarise else df, urls)
        if self.reshape:
            df = self.reshape(df, as_of)
        date_cols = {name for name, dtype in df.dtypes if dtype == "date"}
        columns = [
            F.col(name).cast("string") if name in date_cols else name
            for name in self.roles
        ]
        return df.select(*INSTANCE_LABELS, *columns)


def gauge_samples(
    df: DataFrame, prefix: str, labels: Sequence[str], gauges: Sequence[str]
) -> DataFrame:
    """Unpivot to one sample per row and gauge, with labels formatted as `name="value",...`."""
    dtypes = dict(df.dtypes)
    label_pairs = [_format_label_pair(name, dtypes[name]) for name in sorted(labels)]
    gauge_structs = [
        F.struct(
            F.lit(f"{prefix}_{name}").alias("metric"),
            F.col(name).cast("double").alias("value"),
        )
        for name in gauges
    ]
    formatted_labels = F.concat_ws(",", *label_pairs).alias("labels")
    samples = df.select(
        *INSTANCE_LABELS, formatted_labels, F.inline(F.array(*gauge_structs))
    )
    return samples.select("metric", *INSTANCE_LABELS, "labels", "value")


def exposition_lines(series: DataFrame) -> DataFrame:
    """Format samples, one per series, as sorted `metric, line` rows in the Prometheus text format.

    Lines are grouped by metric, each group starting with its `# TYPE` header. Nulls become NaN.
    """
    label_pairs = [_format_label_pair(name, "string") for name in INSTANCE_LABELS]
    labels = F.concat_ws(",", *label_pairs, F.nullif("labels", F.lit("")))
    value = F.coalesce(F.col("value").cast("string"), F.lit("NaN"))
    line = F.concat("metric", F.lit("{"), labels, F.lit("} "), value).alias("line")
    headers = series.select(
        "metric", F.format_string("# TYPE %s gauge", "metric")
    ).distinct()
    # Headers come first because `#` sorts before any valid first character of a metric name.
    return series.select("metric", line).union(headers).orderBy("metric", "line")


def _format_label_pair(name: str, dtype: str) -> Column:
    if dtype == "timestamp":
        text = F.date_format(name, "yyyy-MM-dd HH:mm:ss")
    else:
        text = F.col(name).cast("string")
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.concat_ws("", F.lit(f'{name}="'), text, F.lit('"'))
