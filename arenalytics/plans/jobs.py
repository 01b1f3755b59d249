"""Catalogue of the batch jobs by name, for the command line and for tests."""

from __future__ import annotations

from . import catalog, dashboard, enrichment, pages, replies, sessions

JOBS = {
    # session preparation
    "conform_session_columns": sessions.conform_session_columns_job,
    "exclude_test_venues": sessions.exclude_test_venues,
    "valid_sessions": sessions.valid_sessions,
    "valid_sessions_strict": sessions.valid_sessions_strict,
    "calendar_features": sessions.calendar_features,
    "session_quality_report": sessions.session_quality_report,
    "session_table_upsert": sessions.session_table_upsert,
    # attendance
    "venue_attendance": sessions.venue_attendance,
    "established_attendance": sessions.established_attendance,
    "established_rows": sessions.established_rows,
    "rank_venues": sessions.rank_venues,
    "yearly_attendance_rollforward": sessions.yearly_attendance_rollforward,
    "weekday_hour_profile": sessions.weekday_hour_profile,
    "new_venues_per_year": sessions.new_venues_per_year,
    "attendance_growth": sessions.attendance_growth,
    "attendance_forecast": sessions.attendance_forecast,
    "player_retention": sessions.player_retention,
    "active_players": sessions.active_players,
    # dashboard
    "dashboard_refresh": dashboard.dashboard_refresh,
    "venue_directory": dashboard.venue_directory,
    "peak_occupancy": dashboard.peak_occupancy,
    "catalog_history": dashboard.catalog_history,
    # enrichment and audits
    "distinct_venue_addresses": enrichment.distinct_venue_addresses,
    "geocode_venues": enrichment.geocode_venues,
    "attach_places": enrichment.attach_places,
    "distinct_coordinates": enrichment.distinct_coordinates,
    "reverse_geocode_points": enrichment.reverse_geocode_points,
    "subdivision_code_lookup": enrichment.subdivision_code_lookup,
    "attach_subdivisions": enrichment.attach_subdivisions,
    "holiday_flags": enrichment.holiday_flags,
    "prepared_valid_sessions": enrichment.prepared_valid_sessions,
    "prepare_sessions": enrichment.prepare_sessions,
    "holidays_by_country": enrichment.holidays_by_country,
    "holiday_summary": enrichment.holiday_summary,
    "holiday_examples": enrichment.holiday_examples,
    "holiday_attendance": enrichment.holiday_attendance,
    "geocode_coverage": enrichment.geocode_coverage,
    "approx_geocode_coverage": enrichment.approx_geocode_coverage,
    "coordinate_collisions": enrichment.coordinate_collisions,
    "subdivision_coverage": enrichment.subdivision_coverage,
    "regional_attendance": enrichment.regional_attendance,
    # stored lookup replies
    "parse_geocode_replies": replies.parse_geocode_replies,
    "parse_admin_replies": replies.parse_admin_replies,
    "resolve_lookup_replies": replies.resolve_lookup_replies,
    "attach_places_from_replies": replies.attach_places_from_replies,
    "enrich_sessions_by_lookup": replies.enrich_sessions_by_lookup,
    # listing catalogue and map
    "read_listing_files": catalog.read_listing_files,
    "normalize_listings": catalog.normalize_listings,
    "latest_listing_per_key": catalog.latest_listing_per_key,
    "listing_geocode_status": catalog.listing_geocode_status,
    "catalog_from_listings": catalog.catalog_from_listings,
    "mappable_venues": catalog.mappable_venues,
    "provider_counts": catalog.provider_counts,
    "rank_providers": catalog.rank_providers,
    "contact_completeness": catalog.contact_completeness,
    "extraction_audit": catalog.extraction_audit,
    "network_footprint": catalog.network_footprint,
    "country_venue_counts": catalog.country_venue_counts,
    "catalog_point_collisions": catalog.catalog_point_collisions,
    "cluster_points": catalog.cluster_points,
    "map_markers": catalog.map_markers,
    "marker_clusters_radius": catalog.marker_clusters_radius,
    "marker_cluster_tree": catalog.marker_cluster_tree,
    "map_publication": catalog.map_publication,
    "export_catalog_csv": catalog.export_catalog_csv,
    "export_listings_jsonl": catalog.export_listings_jsonl,
    "geocode_catalog_addresses": catalog.geocode_catalog_addresses,
    "nearest_competitors": catalog.nearest_competitors,
    "place_typed_addresses": catalog.place_typed_addresses,
    # stored pages
    "latest_pages": pages.latest_pages,
    "page_links": pages.page_links,
    "detail_page_fields": pages.detail_page_fields,
    "accordion_sections": pages.accordion_sections,
    "card_venues": pages.card_venues,
    "side_panel_contacts": pages.side_panel_contacts,
    "phone_tokens": pages.phone_tokens,
    "page_text": pages.page_text,
    "text_phones": pages.text_phones,
    "page_phones": pages.page_phones,
    "catalog_from_pages": pages.catalog_from_pages,
    "crawl_venue_sites": pages.crawl_venue_sites,
}
