"""Convert scrapes to snapshots and provide common queries over the snapshot history."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms import ordering
from fleetpulse.functions.json import may_contain, with_paths
from fleetpulse.operators.configuration import analysis_document
from fleetpulse.operators.redaction import redacted_settings
from fleetpulse.operators.responses import SCRAPE_KEY

DOCTYPES = ("error", "monitoring", "dashboard_datasource", "settings", "analysis")
TIME_ORDER = ("created", "id")

# JSON path to the document count of the instance's primary database in a monitoring snapshot.
DOC_COUNT_PATH = "couchdb.main.doc_count"

MESSAGE_STATES = ("due", "muted", "failed", "delivered", "scheduled")

# Values that reports extract from monitoring snapshots: reading kind -> column name -> JSON path.
READINGS = {
    "backlog_readings": {
        "clock": "date.current",
        "version": "version.app",
        "backlog": "sentinel.backlog",
    },
    "limit_readings": {"users_past_replication_limit": "replication_limit.count"},
    "message_readings": {
        **{state: f"messaging.outgoing.state.{state}" for state in MESSAGE_STATES},
        "users_past_replication_limit": "replication_limit.count",
        "doc_count": DOC_COUNT_PATH,
    },
}


def scrape_snapshots(scrapes: DataFrame) -> DataFrame:
    """Convert each assessed scrape to up to four snapshots, or to one `error` if it failed."""
    succeeded = F.col("failure").isNull()
    has_config = succeeded & F.col("config").isNotNull()
    documents = {
        "error": F.when(~succeeded, F.to_json(F.struct("failure.status"))),
        "monitoring": F.when(succeeded, F.col("monitoring")),
        "dashboard_datasource": F.when(succeeded, F.col("datasources")),
        "settings": F.when(has_config, redacted_settings()),
        "analysis": F.when(has_config, analysis_document()),
    }
    columns = [doc.alias(doctype) for doctype, doc in documents.items()]
    unpivoted = scrapes.select(*SCRAPE_KEY, "created", *columns).unpivot(
        [*SCRAPE_KEY, "created"], list(documents), "doctype", "doc"
    )
    return unpivoted.dropna(subset="doc").select(
        *SCRAPE_KEY, "doctype", "created", "doc"
    )


def filter_by_doctype(snapshots: DataFrame, doctype: str) -> DataFrame:
    """Filter snapshots or readings to one doctype."""
    return snapshots.filter(F.col("doctype") == doctype).drop("doctype", "run_id")


def drop_undated(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null `created`, which cannot be ordered in a time series."""
    return snapshots.filter(F.col("created").isNotNull())


def get_latest_snapshots(snapshots: DataFrame, doctype: str) -> DataFrame:
    """Return each instance's latest snapshot of a doctype. A null `created` sorts as latest."""
    sort_keys = [*ordering.order_nulls_last("created"), "id"]
    return ordering.get_last_per_key(
        filter_by_doctype(snapshots, doctype), ["url_id"], sort_keys
    )


def since(snapshots: DataFrame, doctype: str, start: datetime) -> DataFrame:
    """Return snapshots of a doctype from `start` onwards, plus each instance's latest earlier one.

    This is enough to compute every change since `start`. The earlier snapshots are ranked without
    their `doc` column.
    """
    filtered = snapshots.filter(F.col("doctype") == doctype)
    earlier = filtered.filter(F.col("created") < start)
    latest = ordering.get_last_per_key(
        earlier.select("url_id", *TIME_ORDER), ["url_id"], TIME_ORDER
    )
    predecessors = earlier.join(latest.select("id"), "id", "left_semi")
    return filtered.filter(F.col("created") >= start).unionByName(predecessors)


def extract_readings(
    snapshots: DataFrame, kinds: Iterable[str] = tuple(READINGS)
) -> DataFrame:
    """Replace each snapshot's document with string columns for the given kinds of `READINGS`.

    Doctypes other than `monitoring` are parsed only if they may contain a replication limit.
    """
    doc = F.col("doc")
    should_parse = (F.col("doctype") == "monitoring") | may_contain(
        doc, '"replication_limit"'
    )
    df = snapshots.select(
        "id", "url_id", "doctype", "created", F.when(should_parse, doc).alias("doc")
    )
    return with_paths(
        df, {name: path for kind in kinds for name, path in READINGS[kind].items()}
    )


class Timeline:
    """Range partitioning of dated snapshots by `keys`, time and id, with one segment per task.

    Boundaries are sampled quantiles of that sort order, which avoids skew even when a bulk load
    gives most rows the same timestamp. Sampling does not read the documents.
    """

    def __init__(self, dated_snapshots: DataFrame, keys: Sequence[str] = ("url_id",)):
        self.keys = keys
        sort_keys = [*keys, F.unix_micros("created"), "id"]
        self.segment = ordering.quantile_segment(dated_snapshots, sort_keys)

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a `previous` struct with the `columns` of the preceding row in `df`."""
        return ordering.with_previous(
            df, self.keys, TIME_ORDER, [self.segment], columns
        )

    def with_least_later(self, df: DataFrame, value_column: str) -> DataFrame:
        """Add `later`, the minimum of `value_column` over the following rows in `df`."""
        return ordering.with_least_later(
            df, self.keys, TIME_ORDER, [self.segment], value_column
        )
