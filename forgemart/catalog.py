"""Registry of the analyses, models and streaming jobs that the CLI exposes by name."""

from forgemart.analytics import pull_requests, repos, rollups, sketches, users
from forgemart.graph import communities, components, forks, influence, similarity
from forgemart.models import bots, forecast, merges, recommendations, segments
from forgemart.operators import profiles, quality
from forgemart.schemas import EVENT_LINES, RAW_EVENTS, STAGED_EVENTS
from forgemart.streaming import ingest, matching, summaries

# Each function takes the raw events DataFrame.
ANALYSES = {
    "daily-totals": quality.event_totals_by_day,
    "hourly-volume": profiles.hourly_volume,
    "missing-pushes": profiles.missing_pushes,
    "payload-shapes": profiles.payload_shapes,
    "payload-sizes": sketches.payload_size_quantiles,
    "daily-distincts": sketches.daily_distincts,
    "heavy-repos": sketches.heavy_repos,
    "rollup": rollups.activity_rollup,
    "org-scorecard": rollups.org_weekly_scorecard,
    "sessions": users.sessions,
    "retention": users.weekly_retention,
    "active-users": users.rolling_active_users,
    "tier-transitions": users.weekly_tier_transitions,
    "segments": segments.user_segments,
    "commits": repos.push_commits,
    "daily-top-repos": repos.daily_top_repos,
    "trending-repos": repos.trending_repos,
    "concentration": repos.contributor_concentration,
    "funnel": repos.star_fork_pr_funnel,
    "pull-requests": pull_requests.lifecycles,
    "time-to-merge": pull_requests.time_to_merge_by_org,
    "review-coverage": pull_requests.review_coverage_by_org,
    "issue-backlog": pull_requests.open_issue_backlog,
    "similar-repos": similarity.similar_repos,
    "ecosystems": components.collaboration_components,
    "communities": communities.repo_communities,
    "influence": influence.repo_influence,
    "forks": forks.fork_families,
}

# Each function takes the raw events DataFrame and a training cutoff time.
MODELS = {
    "merges": merges.predict_merges,
    "bots": bots.score_accounts,
    "recommendations": recommendations.recommend_repos,
    "volume": forecast.forecast_week,
}

# Each entry is (table defining the input schema, function that starts the streaming query).
STREAMS = {
    "lines": (EVENT_LINES, ingest.store_line_stream),
    "star": (STAGED_EVENTS, ingest.keep_star_current),
    "merge-rates": (STAGED_EVENTS, summaries.keep_merge_rates),
    "hourly-counts": (RAW_EVENTS, summaries.keep_hourly_counts),
    "daily-tiers": (RAW_EVENTS, summaries.keep_daily_tiers),
    "close-matches": (RAW_EVENTS, matching.keep_close_matches),
}
