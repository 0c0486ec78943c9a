"""Job registry, keyed by name. Each job takes a session and input path, and returns a DataFrame."""

from placekin.plans import (
    densify,
    encoding,
    geography,
    graph,
    ingest,
    list_reports,
    matrix,
    models,
    publish,
    rebuild,
    release,
    serving,
    similarity,
    sketches,
    titles,
    tuning,
    updates,
)
from placekin.streaming import edits, records

JOBS = {
    job.__name__: job
    for job in (
        rebuild.monthly_rebuild,
        ingest.ingest_history_dump,
        ingest.ingest_article_dump,
        ingest.extract_coordinates,
        ingest.select_geotagged_history,
        ingest.snapshot_shard_check,
        ingest.dump_quarantine_report,
        ingest.read_revision_lines,
        ingest.infer_line_schema,
        ingest.extract_infobox_coordinates,
        ingest.locate_place_articles,
        ingest.resolve_title_redirects,
        densify.prune_revisions,
        densify.densify_history,
        densify.build_page_table,
        densify.build_edit_counts,
        densify.dense_page_ids,
        densify.dense_user_ids,
        densify.dense_articles,
        matrix.namespace_yield,
        matrix.input_integrity_report,
        matrix.page_marginals,
        matrix.user_marginals,
        matrix.matrix_totals,
        matrix.inverse_df_curve,
        matrix.inverse_users_curve,
        matrix.bell_weights,
        matrix.inverse_magnitudes,
        similarity.similar_pages,
        similarity.similar_far_pages,
        similarity.cosine_pairs,
        similarity.approx_similar_pages,
        similarity.approx_editor_overlap,
        encoding.score_percentiles,
        encoding.quantise_scores,
        encoding.log_codes,
        encoding.encoding_error,
        encoding.approx_score_percentiles,
        publish.publish_page_positions,
        publish.publish_tops_wide,
        publish.publish_packed_tops,
        publish.publish_packed_far_tops,
        publish.publish_rank_files,
        publish.decode_published_tops,
        release.publish_export_manifest,
        serving.lookup_by_number,
        serving.serve_related_places,
        titles.build_title_index,
        titles.title_lookup,
        titles.title_search,
        titles.title_phrase_search,
        titles.title_autocomplete,
        titles.build_prefix_completions,
        geography.nearest_pages,
        geography.geo_grid_density,
        geography.far_link_flows,
        geography.user_footprint,
        list_reports.neighbor_distances,
        list_reports.near_far_overlap,
        list_reports.mutual_far_pairs,
        list_reports.neighbor_hubs,
        list_reports.explain_far_match,
        list_reports.snapshot_neighbor_churn,
        tuning.similarity_by_distance,
        tuning.far_distance_sweep,
        tuning.bell_sweep,
        updates.merge_edit_counts,
        updates.extend_dense_ids,
        updates.upsert_coordinates,
        updates.refresh_similar_pages,
        edits.stream_prune_edits,
        edits.stream_edit_counts,
        edits.stream_page_activity,
        edits.stream_edit_sessions,
        records.stream_ingest_shards,
        records.stream_latest_coordinates,
        graph.similarity_components,
        graph.similarity_pagerank,
        graph.similarity_hops,
        graph.similarity_communities,
        models.page_embeddings,
        models.recommend_pages,
        models.predict_page_locations,
        models.suspect_coordinates,
        models.cluster_page_locations,
        sketches.approx_page_users,
        sketches.approx_heavy_users,
    )
}
