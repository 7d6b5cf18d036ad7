"""Reference SQL for DuckDB, by query name, over the tables registered as views.

Each statement states what its query returns; tests compare the Spark result
with it. The statements live beside the code of their queries.
"""

from mapextract.operators import entities, indexes, quality, stats
from mapextract.plans import calls, extract_sql

ORACLE_SQL: dict[str, str] = {
    "map_extract": extract_sql.MAP_EXTRACT_SQL,
    "map_extract_monolithic": extract_sql.MAP_EXTRACT_MONOLITHIC_SQL,
    "extract_stats": extract_sql.EXTRACT_STATS_SQL,
    "extract_sizes_per_call": extract_sql.EXTRACT_SIZES_PER_CALL_SQL,
    "node_xml": extract_sql.NODE_LINES_SQL,
    "way_xml": extract_sql.WAY_LINES_SQL,
    "relation_xml": extract_sql.RELATION_LINES_SQL,
    "batch_lookup_nodes": extract_sql.BATCH_LOOKUP_NODES_SQL,
    "serve_lookup_calls": extract_sql.SERVE_LOOKUP_CALLS_SQL,
    "nodes_in_boxes": extract_sql.NODES_IN_BOXES_SQL,
    "ways_of_nodes": indexes.WAYS_OF_NODES_SQL,
    "relations_of_members": indexes.RELATIONS_OF_MEMBERS_SQL,
    "parent_relations": indexes.PARENT_RELATIONS_SQL,
    "collect_way_nodes": indexes.COLLECT_WAY_NODES_SQL,
    "way_geometry": indexes.WAY_GEOMETRY_SQL,
    "changeset_authors": entities.CHANGESET_AUTHORS_SQL,
    "orphan_children": quality.ORPHAN_CHILDREN_SQL,
    "relation_member_status": quality.RELATION_MEMBER_STATUS_SQL,
    "duplicate_positions": quality.DUPLICATE_POSITIONS_SQL,
    "user_contributions": stats.USER_CONTRIBUTIONS_SQL,
    "tag_key_stats": stats.TAG_KEY_STATS_SQL,
    "changesets_per_month": stats.CHANGESETS_PER_MONTH_SQL,
    "way_bounds": stats.WAY_BOUNDS_SQL,
    "call_status_report": calls.CALL_STATUS_REPORT_SQL,
    "validate_map_calls": calls.VALIDATE_MAP_CALLS_SQL,
}
