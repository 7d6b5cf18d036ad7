"""Fixed schemas of the ten map tables, the call log, raw map files and results."""

from pyspark.sql import types as T

# Input tables: column name -> Spark DDL type. Reads never infer a schema.
TABLE_DDL = {
    "current_nodes": "id BIGINT, latitude INT, longitude INT, changeset_id BIGINT, visible BOOLEAN, "
    "timestamp TIMESTAMP_NTZ, tile BIGINT, version BIGINT",
    "current_node_tags": "node_id BIGINT, k STRING, v STRING",
    "current_ways": "id BIGINT, changeset_id BIGINT, timestamp TIMESTAMP_NTZ, visible BOOLEAN, version BIGINT",
    "current_way_tags": "way_id BIGINT, k STRING, v STRING",
    "current_way_nodes": "way_id BIGINT, node_id BIGINT, sequence_id BIGINT",
    "current_relations": "id BIGINT, changeset_id BIGINT, timestamp TIMESTAMP_NTZ, visible BOOLEAN, version BIGINT",
    "current_relation_tags": "relation_id BIGINT, k STRING, v STRING",
    "current_relation_members": "relation_id BIGINT, member_type STRING, member_id BIGINT, "
    "member_role STRING, sequence_id BIGINT",
    "changesets": "id BIGINT, user_id BIGINT, created_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, "
    "num_changes INT, min_lat INT, max_lat INT, min_lon INT, max_lon INT",
    "users": "id BIGINT, display_name STRING, data_public BOOLEAN, creation_time TIMESTAMP_NTZ",
}

MAP_TABLES = tuple(TABLE_DDL)

API_CALLS_DDL = (
    "call_id BIGINT, call_type STRING, object_id BIGINT, minlon DOUBLE, minlat DOUBLE, maxlon DOUBLE, "
    "maxlat DOUBLE, requested_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, client STRING, status INT, "
    "duration_ms INT"
)

MAP_FILES_DDL = "file_id BIGINT, path STRING, content STRING, fetched_at TIMESTAMP_NTZ"

# Columns each table must carry for the extract; extra columns are allowed.
REQUIRED_COLUMNS = {
    "current_nodes": ["id", "latitude", "longitude", "changeset_id", "visible", "timestamp", "version"],
    "current_node_tags": ["node_id", "k", "v"],
    "current_ways": ["id", "changeset_id", "visible", "timestamp", "version"],
    "current_way_tags": ["way_id", "k", "v"],
    "current_way_nodes": ["way_id", "node_id", "sequence_id"],
    "current_relations": ["id", "changeset_id", "visible", "timestamp", "version"],
    "current_relation_tags": ["relation_id", "k", "v"],
    "current_relation_members": ["relation_id", "member_type", "member_id", "member_role", "sequence_id"],
    "changesets": ["id", "user_id"],
    "users": ["id", "display_name", "data_public"],
}

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)

# The first seven fields shared by nodes, ways and relations.
META_COLUMNS = ["id", "visible", "version", "changeset", "timestamp", "user", "uid"]
NODE_COLUMNS = META_COLUMNS + ["lat", "lon", "tags"]
WAY_COLUMNS = META_COLUMNS + ["tags", "nodes"]
RELATION_COLUMNS = META_COLUMNS + ["tags", "members"]

DOCUMENT_DDL = "section INT, id BIGINT, line STRING"
