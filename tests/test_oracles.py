"""Each job with a SQL statement of its result must equal DuckDB on the same tables."""

import os

import pytest

from graphvec.plans import jobs
from graphvec.streaming import edges as streams
from tests.oracle import compare, duckdb_views

CASES = {
    "copurchase_graph": (jobs.copurchase_graph_job, jobs.COPURCHASE_GRAPH_SQL),
    "trade_graph": (jobs.trade_graph_job, jobs.TRADE_GRAPH_SQL),
    "graph_snapshot_as_of": (jobs.graph_snapshot_as_of_job, jobs.GRAPH_SNAPSHOT_AS_OF_SQL),
    "late_edge_audit": (jobs.late_edge_audit_job, jobs.LATE_EDGE_AUDIT_SQL),
    "current_edges": (jobs.current_edges_job, jobs.CURRENT_EDGES_SQL),
    "lookup_vectors": (jobs.lookup_vectors_job, jobs.LOOKUP_VECTORS_SQL),
    "zero_vectors": (jobs.zero_vectors_job, jobs.ZERO_VECTORS_SQL),
    "pad_vectors": (jobs.pad_vectors_job, jobs.PAD_VECTORS_SQL),
    "sum_vectors": (jobs.sum_vectors_job, jobs.MERGE_LEVELS_SQL.replace(
        "v AS (SELECT vertex_id AS vertex FROM graph_vertices UNION SELECT vertex FROM r)",
        "v AS (SELECT DISTINCT vertex FROM r)")),
    "region_vector_rejects": (jobs.region_vector_rejects_job, jobs.REGION_VECTOR_REJECTS_SQL),
    "merge_levels": (jobs.merge_levels_job, jobs.MERGE_LEVELS_SQL),
    "save_embeddings": (jobs.save_embeddings_job, jobs.MERGE_LEVELS_SQL),
    "load_edge_list": (jobs.load_edge_list_job, jobs.LOAD_EDGE_LIST_SQL),
    "edge_list_rejects": (jobs.edge_list_rejects_job, jobs.EDGE_LIST_REJECTS_SQL),
    "cut_edges": (jobs.cut_edges_job, jobs.CUT_EDGES_SQL),
    "border_vertices": (jobs.border_vertices_job, jobs.BORDER_VERTICES_SQL),
    "split_dimensions": (jobs.split_dimensions_job, jobs.SPLIT_DIMENSIONS_SQL),
    "terminal_level": (jobs.terminal_level_job, jobs.TERMINAL_LEVEL_SQL),
    "partition_members": (jobs.partition_members_job, jobs.PARTITION_MEMBERS_SQL),
    "hierarchy_levels": (jobs.hierarchy_levels_job, jobs.HIERARCHY_LEVELS_SQL),
    "region_sizes": (jobs.region_sizes_job, jobs.REGION_SIZES_SQL),
    "level_cut_share": (jobs.level_cut_share_job, jobs.LEVEL_CUT_SHARE_SQL),
    "connected_components": (jobs.connected_components_job, jobs.CONNECTED_COMPONENTS_SQL),
    "normalize_edges": (jobs.normalize_edges_job, jobs.NORMALIZE_EDGES_SQL),
    "graph_vertex_set": (jobs.graph_vertex_set_job, jobs.GRAPH_VERTEX_SET_SQL),
    "undirected_edges": (jobs.undirected_edges_job, jobs.UNDIRECTED_EDGES_SQL),
    "neighbor_sets": (jobs.neighbor_sets_job, jobs.NEIGHBOR_SETS_SQL),
    "vertex_degrees": (jobs.vertex_degrees_job, jobs.VERTEX_DEGREES_SQL),
    "drop_isolated_vertices": (jobs.drop_isolated_vertices_job, jobs.DROP_ISOLATED_VERTICES_SQL),
    "neighbor_overlap": (jobs.neighbor_overlap_job, jobs.NEIGHBOR_OVERLAP_SQL),
    "edge_triangles": (jobs.edge_triangles_job, jobs.EDGE_TRIANGLES_SQL),
    "edge_triplets": (jobs.edge_triplets_job, jobs.EDGE_TRIPLETS_SQL),
    "internal_edges": (jobs.internal_edges_job, jobs.INTERNAL_EDGES_SQL),
    "degree_distribution": (jobs.degree_distribution_job, jobs.DEGREE_DISTRIBUTION_SQL),
    "top_degree_vertices": (jobs.top_degree_vertices_job, jobs.TOP_DEGREE_VERTICES_SQL),
    "edge_quality_report": (jobs.edge_quality_report_job, jobs.EDGE_QUALITY_REPORT_SQL),
    "dangling_edges": (jobs.dangling_edges_job, jobs.DANGLING_EDGES_SQL),
    "trainable_partitions": (jobs.trainable_partitions_job, jobs.TRAINABLE_PARTITIONS_SQL),
    "walk_starts": (jobs.walk_starts_job, jobs.WALK_STARTS_SQL),
    "transition_probs": (jobs.transition_probs_job, jobs.TRANSITION_PROBS_SQL),
    "stream_vertex_degrees": (streams.stream_vertex_degrees_job, jobs.VERTEX_DEGREES_SQL),
    "stream_current_edges": (streams.stream_current_edges_job, jobs.CURRENT_EDGES_SQL),
    "stream_hourly_edge_counts": (streams.stream_hourly_edge_counts_job, jobs.STREAM_HOURLY_EDGE_COUNTS_SQL),
}

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    assert compare(job(spark, folder), duckdb_views(folder), sql) is None
