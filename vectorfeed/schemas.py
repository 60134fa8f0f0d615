"""Fixed schemas of the change feed and of the vector collection."""

from pyspark.sql import types as T

# Columns of a record as a message broker (Kafka) returns it.
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The part of a change event the feed reads.  Field types are loose on
# purpose: a field of an unexpected type comes back NULL, the rest survive.
CHANGE_EVENT_DDL = (
    "operationType STRING, "
    "ns STRUCT<db: STRING, coll: STRING>, "
    "documentKey STRUCT<_id: STRUCT<`$oid`: STRING>>, "
    "clusterTime STRUCT<`$timestamp`: STRUCT<t: BIGINT, i: BIGINT>>, "
    "fullDocument MAP<STRING, STRING>"
)

# One stored row of the vector collection; ``batch_id`` is the folder partition.
COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Defaults of the store: vector width, stored text limit and hits per question.
EMBEDDING_DIM = 768
MAX_TEXT_LENGTH = 5000
DEFAULT_TOP_K = 400
