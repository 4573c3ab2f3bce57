"""Explicit schemas of the raw input tables, so that no job depends on schema inference."""

from pyspark.sql import types as T

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friends", T.StringType()),
])

PROFILE_FIELDS = ["first_name", "last_name", "address", "city", "state", "zip", "country",
                  "login", "dob"]

PROFILES = T.StructType(
    [T.StructField("user_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType()) for name in PROFILE_FIELDS]
)

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType(), False),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("business_id", T.StringType(), False),
    T.StructField("stars", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("item_id", T.IntegerType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
])

ARTICLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("sectionName", T.StringType()),
    T.StructField("webPublicationDate", T.TimestampType()),
    T.StructField("fields", T.StructType([
        T.StructField("headline", T.StringType()),
        T.StructField("bodyText", T.StringType()),
    ])),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("response", T.StructType([
        T.StructField("status", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("currentPage", T.IntegerType()),
        T.StructField("results", T.ArrayType(ARTICLE)),
    ]), False),
])

DIGIT_TRAIN = T.StructType([
    T.StructField("image_id", T.LongType(), False),
    T.StructField("label", T.IntegerType(), False),
    T.StructField("pixels", T.ArrayType(T.FloatType()), False),
])

DIGIT_TEST = T.StructType([
    T.StructField("image_id", T.LongType(), False),
    T.StructField("pixels", T.ArrayType(T.FloatType()), False),
])

TABLES = {
    "friend_lists": FRIEND_LISTS,
    "profiles": PROFILES,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "ratings": RATINGS,
    "messages": MESSAGES,
    "article_pages": ARTICLE_PAGES,
    "digit_train": DIGIT_TRAIN,
    "digit_test": DIGIT_TEST,
}
