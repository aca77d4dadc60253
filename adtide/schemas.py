"""Landed and curated schemas.

Landed records arrive with every scalar as a string (a few nested numbers aside), and absent
fields omitted. We read each resource with an explicit schema whose leaves are strings, then
cast once into the curated types. A value that fails its cast reads NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


# Fields every entity resource shares.
COMMON_FIELDS = ("id", "updated_time", "created_time", "name", "status", "effective_status")

_TARGETING = T.StructType(
    _strings("age_min", "age_max")
    + [T.StructField("geo_locations", T.StructType([T.StructField("countries", T.ArrayType(S))]))]
)
_SPECS = T.ArrayType(T.MapType(S, T.ArrayType(S)))

LANDED = {
    "campaigns": T.StructType(
        _strings(*COMMON_FIELDS, "objective", "start_time", "stop_time", "daily_budget", "lifetime_budget")
    ),
    "ad_sets": T.StructType(
        _strings(*COMMON_FIELDS, "campaign_id", "start_time", "end_time", "daily_budget", "lifetime_budget",
                 "optimization_goal")
        + [T.StructField("promoted_object", T.StructType(_strings("page_id", "pixel_id")))]
        + _strings("billing_event", "bid_amount", "bid_strategy")
        + [T.StructField("targeting", _TARGETING)]
    ),
    "ads": T.StructType(
        _strings(*COMMON_FIELDS, "adset_id", "campaign_id")
        + [
            T.StructField("creative", T.StructType(_strings("id"))),
            T.StructField("targeting", _TARGETING),
            T.StructField("tracking_specs", _SPECS),
            T.StructField("conversion_specs", _SPECS),
        ]
    ),
    "ad_creatives": T.StructType(
        _strings("id", "name", "status", "thumbnail_url")
        + [
            T.StructField(
                "object_story_spec",
                T.StructType(
                    _strings("page_id")
                    + [T.StructField("link_data", T.StructType(_strings("link", "message")))]
                ),
            )
        ]
        + _strings("effective_object_story_id", "call_to_action_type", "object_type", "template_url",
                   "url_tags", "instagram_actor_id", "product_set_id")
    ),
    "leads": T.StructType(
        _strings("id", "created_time", "ad_id", "ad_name", "adset_id", "adset_name", "campaign_id",
                 "campaign_name", "form_id")
        + [
            T.StructField(
                "field_data",
                T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("values", T.ArrayType(S))])),
            )
        ]
    ),
}

# Curated column types of the entity tables, in output order (tenant_id first, load_id last).
# Kinds: bigint ids and budgets, ts times, str scalars kept exactly, or a nested Spark type.
CURATED_KINDS = {
    "campaigns": [
        ("id", "bigint"), ("updated_time", "ts"), ("created_time", "ts"), ("name", "str"),
        ("status", "str"), ("effective_status", "str"), ("objective", "str"), ("start_time", "ts"),
        ("stop_time", "ts"), ("daily_budget", "bigint"), ("lifetime_budget", "bigint"),
    ],
    "ad_sets": [
        ("id", "bigint"), ("updated_time", "ts"), ("created_time", "ts"), ("name", "str"),
        ("status", "str"), ("effective_status", "str"), ("campaign_id", "bigint"), ("start_time", "ts"),
        ("end_time", "ts"), ("daily_budget", "bigint"), ("lifetime_budget", "bigint"),
        ("optimization_goal", "str"), ("promoted_object", "struct"), ("billing_event", "str"),
        ("bid_amount", "bigint"), ("bid_strategy", "str"), ("targeting", "targeting"),
    ],
    "ads": [
        ("id", "bigint"), ("updated_time", "ts"), ("created_time", "ts"), ("name", "str"),
        ("status", "str"), ("effective_status", "str"), ("adset_id", "bigint"), ("campaign_id", "bigint"),
        ("creative", "creative"), ("targeting", "targeting"), ("tracking_specs", "struct"),
        ("conversion_specs", "struct"),
    ],
    "ad_creatives": [
        ("id", "bigint"), ("name", "str"), ("status", "str"), ("thumbnail_url", "str"),
        ("object_story_spec", "struct"), ("effective_object_story_id", "str"),
        ("call_to_action_type", "str"), ("object_type", "str"), ("template_url", "str"),
        ("url_tags", "str"), ("instagram_actor_id", "str"), ("product_set_id", "str"),
    ],
    "leads": [
        ("id", "bigint"), ("created_time", "ts"), ("ad_id", "bigint"), ("ad_name", "str"),
        ("adset_id", "bigint"), ("adset_name", "str"), ("campaign_id", "bigint"),
        ("campaign_name", "str"), ("form_id", "bigint"), ("field_data", "struct"),
    ],
}

# Attribution windows of an action entry, in the API's order.
ATTRIBUTION_WINDOWS = ("1d_click", "7d_click", "28d_click", "1d_view", "7d_view", "28d_view")
# Action lists of an insights record.
ACTION_LISTS = ("actions", "action_values", "cost_per_action_type", "website_ctr")

_ACTION_RAW = T.StructType(_strings("action_type", "value", *ATTRIBUTION_WINDOWS))

# Scalar fields of an insights record with their curated types, in the fact's column order.
INSIGHT_SCALARS = [
    ("campaign_id", "bigint"), ("adset_id", "bigint"), ("ad_id", "bigint"),
    ("date_start", "date"), ("date_stop", "date"),
    ("reach", "bigint"), ("impressions", "bigint"), ("frequency", "decimal(18,6)"),
    ("clicks", "bigint"), ("unique_clicks", "bigint"), ("ctr", "decimal(18,6)"),
    ("unique_ctr", "decimal(18,6)"), ("cpc", "decimal(18,6)"), ("cpm", "decimal(18,6)"),
    ("cpp", "decimal(18,6)"), ("spend", "decimal(18,6)"),
]
# Fields that later runs add to insights records; older rows read NULL.
INSIGHT_ADDED = [("inline_link_clicks", "bigint")]
INSIGHT_IDS = ("campaign_id", "adset_id", "ad_id")
# Breakdown dimensions a landed insights resource carries beyond the ad-day key.
INSIGHT_DIMENSIONS = {"insights": (), "insights_country": ("country",)}

# Breakdown dimensions that a list of requested fields may name; they are not measures.
DIMENSION_FIELDS = (
    "age", "gender", "country", "region", "dma", "placement", "publisher_platform", "platform_position",
    "impression_device", "hourly_stats_aggregated_by_advertiser_time_zone",
)
# The landed resource that holds each report preset.
PRESET_RESOURCES = {"ads_insights": "insights", "ads_insights_country": "insights_country"}

LANDED_INSIGHT = T.StructType(
    _strings(*(n for n, _ in INSIGHT_SCALARS), *(n for n, _ in INSIGHT_ADDED), "country")
    + [T.StructField(n, T.ArrayType(_ACTION_RAW)) for n in ACTION_LISTS]
)
