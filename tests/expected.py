"""Expected results for each job, defined by either a DuckDB reference query or a brute-force check."""

from tagcue.plans import (
    archive_sql,
    associations_sql,
    audits_sql,
    collection_sql,
    dictionaries_sql,
    evaluation_sql,
    limits_sql,
    model_choice_sql,
    networks_sql,
    recommendations_sql,
    stored_model_sql,
    tag_usage_sql,
    training_sql,
)
from tagcue.streaming import (
    authors_sql,
    ingestion_sql,
    monitoring_sql,
    rollout_sql,
    serving_sql,
    unlearning_sql,
)
from tests import guarantees
from tests.support import assert_matches_sql, rows_of

EXPECTED_SQL = {
    "collect_pair_files": collection_sql.PAIR_FILE_LINES,
    "flatten_search_pages": collection_sql.FLAT_MESSAGES,
    "collect_capped_runs": collection_sql.CAPPED_RUNS,
    "search_posts_by_keyword": archive_sql.KEYWORD_POSTS,
    "upsert_post_archive": archive_sql.LATEST_POST_VERSIONS,
    "apply_delete_notices": archive_sql.DELETED_POSTS,
    "audit_pair_files": audits_sql.PAIR_FILE_COUNTS,
    "audit_refetched_pages": audits_sql.PAGE_NOVELTY,
    "tokenizer_mismatch": audits_sql.MISMATCHED_TOKENS,
    "interaction_matrix_shape": audits_sql.MATRIX_SHAPES,
    "encode_post_vectors": dictionaries_sql.POST_VECTORS,
    "encode_live_messages": dictionaries_sql.LIVE_TOKENS,
    "dictionary_coverage": dictionaries_sql.DAILY_COVERAGE,
    "load_stored_model": stored_model_sql.DECODED_CELLS,
    "export_model_rows": stored_model_sql.SPARSE_ROWS,
    "interaction_cut": associations_sql.KEPT_PAIRS,
    "tag_cooccurrence": associations_sql.TAG_TABLES,
    "cross_occurrence": associations_sql.CROSS_CELLS,
    "merge_daily_counts": associations_sql.DATED_COUNTS,
    "similar_tags": associations_sql.NEAREST_TAGS,
    "trending_tags": associations_sql.RISING_TAGS,
    "mine_tag_rules": tag_usage_sql.TAG_RULES,
    "build_tag_completions": tag_usage_sql.TAG_COMPLETIONS,
    "audit_captured_indicators": tag_usage_sql.CAPTURED_ASSOCIATIONS,
    "build_indicator_model": training_sql.PAIR_FILE_INDICATORS,
    "refresh_stored_model": training_sql.MODEL_CHANGES,
    "location_indicators": training_sql.LOCATION_INDICATORS,
    "stop_word_free_indicators": training_sql.STOP_WORD_FREE_INDICATORS,
    "author_level_indicators": training_sql.AUTHOR_INDICATORS,
    "keyword_models": training_sql.KEYWORD_INDICATORS,
    "rolling_week_indicators": training_sql.WEEKLY_INDICATORS,
    "order_basket_indicators": training_sql.BASKET_INDICATORS,
    "recommend_for_text": recommendations_sql.QUERY_TAGS,
    "score_posts_by_kind": recommendations_sql.SCORES_BY_KIND,
    "recommend_unused_tags": recommendations_sql.UNUSED_TAGS,
    "explain_recommendations": recommendations_sql.SCORE_CONTRIBUTIONS,
    "backfill_untagged_posts": recommendations_sql.RECOMMENDED_TAGS,
    "recommend_mentions": recommendations_sql.RECOMMENDED_MENTIONS,
    "recommend_tags_to_authors": recommendations_sql.AUTHOR_TAGS,
    "best_posts_per_tag": recommendations_sql.TOP_POSTS_PER_TAG,
    "holdout_evaluation": evaluation_sql.HOLDOUT_QUALITY,
    "kind_ablation": evaluation_sql.HITS_BY_KINDS,
    "indicator_limit_sweep": limits_sql.TRIMMED_MODEL_CHANGES,
    "interaction_cut_effect": limits_sql.DOWNSAMPLING_RETENTION,
    "recommendation_exposure": evaluation_sql.TAG_EXPOSURE,
    "compare_models_on_feed": model_choice_sql.PREDICTION_METRICS_BY_MODEL,
    "tag_families": networks_sql.FAMILIES,
    "tag_communities": networks_sql.COMMUNITIES,
    "keyword_expansion": networks_sql.REACHABLE_TAGS,
    "related_tags_by_walk": networks_sql.WALK_DESTINATIONS,
    "account_influence": networks_sql.INFLUENCE,
    "stream_recommend_tags": serving_sql.LIVE_RECOMMENDATIONS,
    "stream_recommend_tracked": serving_sql.TRACKED_RECOMMENDATIONS,
    "recommend_with_place": serving_sql.PLACE_RECOMMENDATIONS,
    "stream_message_reports": serving_sql.MESSAGE_REPORTS,
    "pages_to_live_recommendations": rollout_sql.END_TO_END_RECOMMENDATIONS,
    "stream_daily_model_swap": rollout_sql.NEXT_DAY_RECOMMENDATIONS,
    "stream_collect_interactions": ingestion_sql.COLLECTED_INTERACTIONS,
    "stream_track_terms": ingestion_sql.TERM_MATCHES,
    "stream_harvest_pairs": ingestion_sql.COLLECTED_LIVE_PAIRS,
    "stream_message_table": ingestion_sql.CURRENT_MESSAGES,
    "stream_tag_indicators": ingestion_sql.LIVE_TAG_INDICATORS,
    "stream_feed_health": monitoring_sql.HOURLY_CATEGORIES,
    "stream_top_tags": monitoring_sql.WINDOW_TOP_TAGS,
    "stream_hit_rate": monitoring_sql.HOURLY_HITS,
    "stream_unknown_tags": monitoring_sql.UNKNOWN_TAG_ALERTS,
    "stream_session_recommendations": authors_sql.SESSION_TAGS,
    "stream_tag_adoption": authors_sql.ADOPTED_TAGS,
    "stream_unlearn_deleted_posts": unlearning_sql.REMAINING_INDICATORS,
}


def assert_job_result(job_name, result, data_dir):
    """Validate a job's result against its input tables and return the row count."""
    if job_name in EXPECTED_SQL:
        return assert_matches_sql(result, EXPECTED_SQL[job_name], data_dir)
    rows = rows_of(result)
    getattr(guarantees, job_name)(rows, data_dir)
    return len(rows)
