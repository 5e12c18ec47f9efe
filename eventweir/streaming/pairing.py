"""Build training records directly from the topics by joining each entity's first feature event and first label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.features import feature_map
from eventweir.operators.keyed import anti_join, first_per_key
from eventweir.operators.wire import filter_valid_events
from eventweir.plans.training_records import pair_sides
from eventweir.session import cached, run_concurrently
from eventweir.sources.topics import ARRIVAL_ORDER, Stream
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import DATASETS, Table

_EVENT_KEY = ("topic", "event_id")
_MESSAGE_METADATA_DDL = "broker_timestamp timestamp_ntz, kafka_partition int, kafka_offset bigint, event_id string"

STREAMED_RECORDS = Table(
    "streamed_records",
    """entity_id string, feature_event_id string, label_event_id string, event_timestamp timestamp_ntz,
    label_timestamp timestamp_ntz, target smallint, completed_at timestamp_ntz, features map<string, double>""",
)
SEEN_EVENTS = Table("streamed_event_ids", "topic string, event_id string")
UNPAIRED_EVENTS = Table(
    "streamed_waiting_entities",
    f"""entity_id string,
    reading struct<{_MESSAGE_METADATA_DDL}, event_timestamp timestamp_ntz, vector array<double>>,
    label struct<{_MESSAGE_METADATA_DDL}, label_timestamp timestamp_ntz, target smallint>""",
)


def pairing_job(
    warehouse: Warehouse, messages: Stream, *, name: str = "pairing"
) -> StreamJob:
    """Build a job that appends a training record once an entity's feature event and label have both arrived.

    The delay between the two is unbounded, which rules out a watermarked join. State is instead kept in two
    tables, committed atomically with the records: seen event IDs, and entities with only a feature event or a label.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(
            first_per_key(batch_df, _EVENT_KEY, ARRIVAL_ORDER)
        ) as deduplicated_df:
            new_events_df = anti_join(
                deduplicated_df, transaction.read(SEEN_EVENTS), _EVENT_KEY
            )
            topic_dfs = [
                new_events_df.filter(F.col("topic") == dataset.topic)
                for dataset in DATASETS
            ]
            run_concurrently(
                transaction.spark,
                lambda: transaction.append(SEEN_EVENTS, new_events_df),
                lambda: pair_sides(
                    transaction,
                    *topic_dfs,
                    waiting=UNPAIRED_EVENTS,
                    records=STREAMED_RECORDS,
                    as_records=_to_training_records,
                ),
            )

    columns = (
        *_EVENT_KEY,
        *ARRIVAL_ORDER,
        "entity_id",
        "event_timestamp",
        "label_timestamp",
        "target",
        "vector",
    )
    events = messages.transform(lambda df: filter_valid_events(df).select(*columns))
    return StreamJob(
        warehouse,
        name,
        events,
        commit_each_batch(warehouse, process_batch, [SEEN_EVENTS, STREAMED_RECORDS]),
    )


def _to_training_records(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "features", feature_map(F.col("reading.vector"))
    ).selectExpr(
        "entity_id",
        "reading.event_id AS feature_event_id",
        "label.event_id AS label_event_id",
        "reading.event_timestamp",
        "label.label_timestamp",
        "label.target",
        "greatest(reading.broker_timestamp, label.broker_timestamp) AS completed_at",
        "features",
    )
