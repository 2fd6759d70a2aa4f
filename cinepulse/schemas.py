"""Declared schemas and value vocabularies of the two event families."""

from pyspark.sql import types as T

# The ten activity fields, in landed CSV column order.
ACTIVITY_FIELDS = [
    "user_id", "movie_id", "timestamp", "event_type", "page",
    "movie_category", "utm_source", "utm_medium", "utm_campaign", "utm_content",
]

# The nine interaction fields, in landed CSV column order.
INTERACTION_FIELDS = [
    "user_id", "movie_id", "timestamp", "event_type", "movie_category",
    "page", "rating", "review", "liked",
]

# Interaction fields that carry integers; everything else is text.
INTERACTION_INT_TYPES = {"user_id": "bigint", "rating": "int", "review": "int", "liked": "int"}

ACTIVITY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ACTIVITY_FIELDS])

INTERACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("movie_category", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review", T.IntegerType()),
    T.StructField("liked", T.IntegerType()),
])

# Raw topic records: one row per delivered message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Known activity vocabularies, per column, as the event producer emits them.
ACTIVITY_VOCABULARY = {
    "event_type": ["movie_click", "like_click", "ad_click", "play_start", "play_complete"],
    "page": ["main", "movie_detail", "campaign"],
    "movie_category": ["action", "comedy", "drama", "sci-fi"],
    "utm_source": ["instagram", "naver", "youtube"],
    "utm_medium": ["social", "banner", "cpc"],
    "utm_campaign": ["spring_sale", "launch2025"],
    "utm_content": ["blue_button", "video_ad"],
}

# Interaction event types and the payload field each one carries.
INTERACTION_PAYLOAD = {
    "movie_click": None,
    "like_click": "liked",
    "rating_submit": "rating",
    "review_submit": "review",
}

# Landing buckets per family, and the consumer group that lands each topic.
ACTIVITY_BUCKET = "act-landing"
INTERACTION_BUCKET = "pref-landing"
ACTIVITY_GROUP = "act-lander"
INTERACTION_GROUP = "pref-lander"

# Zone of batch labels and snapshot dates.
LABEL_ZONE = "Asia/Seoul"
