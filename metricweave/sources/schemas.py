"""Declared schemas of the raw tables.

Reading with a declared schema keeps jobs stable when a file carries extra
columns, and makes a type change fail at the scan instead of deep in a job.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)

GAME_PAYMENTS = _schema(
    ("user_id", LongType()), ("game_name", StringType()),
    ("payment_date", DateType()), ("revenue_amount_usd", MONEY),
)

GAME_PAID_USERS = _schema(
    ("user_id", LongType()), ("language", StringType()),
    ("has_older_device_model", BooleanType()), ("age", IntegerType()),
)

FB_CAMPAIGNS = _schema(("campaign_id", LongType()), ("campaign_name", StringType()))

FB_ADSETS = _schema(
    ("adset_id", LongType()), ("adset_name", StringType()), ("campaign_id", LongType()),
)

FB_ADS_DAILY = _schema(
    ("ad_date", DateType()), ("campaign_id", LongType()), ("adset_id", LongType()),
    ("spend", LongType()), ("impressions", LongType()), ("reach", LongType()),
    ("clicks", LongType()), ("leads", LongType()), ("value", LongType()),
    ("url_parameters", StringType()), ("loaded_at", TimestampType()),
)

GOOGLE_ADS_DAILY = _schema(
    ("ad_date", DateType()), ("campaign_name", StringType()), ("adset_name", StringType()),
    ("spend", LongType()), ("impressions", LongType()), ("reach", LongType()),
    ("clicks", LongType()), ("conversions", LongType()), ("value", LongType()),
    ("url_parameters", StringType()), ("loaded_at", TimestampType()),
)

FB_ADS_REPORT = _schema(
    ("ad_date", StringType()), ("campaign_name", StringType()),
    ("total_spend", DoubleType()), ("total_impressions", LongType()),
    ("total_clicks", LongType()), ("total_value", DoubleType()),
    ("cpc", DoubleType()), ("cpm", DoubleType()), ("ctr", DoubleType()), ("romi", DoubleType()),
)

AB_TEST_USERS = _schema(
    ("user_id", LongType()), ("exposure_ts", TimestampType()),
    ("test_group", StringType()), ("conversion", IntegerType()),
)

AB_TEST_PROFILES = _schema(("user_id", LongType()), ("language", StringType()), ("age", IntegerType()))

AB_TEST_PURCHASES = _schema(
    ("purchase_id", LongType()), ("user_id", LongType()),
    ("purchase_ts", TimestampType()), ("amount_usd", MONEY),
)

GAME_SIGNUPS = _schema(("user_id", LongType()), ("signup_date", DateType()))

SESSION_EVENTS = _schema(
    ("session_id", LongType()), ("user_id", LongType()), ("event_ts", TimestampType()),
    ("event_type", StringType()), ("url_parameters", StringType()),
)

SURVEY_RESPONSES = _schema(
    ("ResponseId", LongType()), ("MainBranch", StringType()), ("Age", StringType()),
    ("Employment", StringType()), ("RemoteWork", StringType()), ("EdLevel", StringType()),
    ("LearnCode", StringType()), ("LearnCodeOnline", StringType()), ("YearsCode", StringType()),
    ("DevType", StringType()), ("Country", StringType()), ("Currency", StringType()),
    ("CompTotal", DoubleType()), ("LanguageHaveWorkedWith", StringType()),
    ("LanguageWantToWorkWith", StringType()), ("WorkExp", DoubleType()),
    ("ConvertedCompYearly", DoubleType()),
)

SURVEY_QUESTIONS = _schema(
    ("qid", StringType()), ("qname", StringType()), ("question", StringType()),
    ("force_resp", BooleanType()), ("answer_type", StringType()), ("selector", StringType()),
)

EVENTS = _schema(
    ("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
    ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "game_payments": GAME_PAYMENTS,
    "game_paid_users": GAME_PAID_USERS,
    "fb_campaigns": FB_CAMPAIGNS,
    "fb_adsets": FB_ADSETS,
    "fb_ads_daily": FB_ADS_DAILY,
    "google_ads_daily": GOOGLE_ADS_DAILY,
    "fb_ads_report": FB_ADS_REPORT,
    "ab_test_users": AB_TEST_USERS,
    "ab_test_profiles": AB_TEST_PROFILES,
    "ab_test_purchases": AB_TEST_PURCHASES,
    "game_signups": GAME_SIGNUPS,
    "session_events": SESSION_EVENTS,
    "survey_responses": SURVEY_RESPONSES,
    "survey_questions": SURVEY_QUESTIONS,
    "events": EVENTS,
}
