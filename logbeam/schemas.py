"""Declared schemas of the inputs.  Identity fields stay strings."""

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Collector topic: one JSON object per line, with arrival time and position.
APP_LOG_RAW = struct(("line_id", L), ("received_at", T.TimestampType()), ("line", S))

# Every key an app object may carry.  All are read as text so that a value of an
# unexpected JSON type never makes a well-formed object unreadable; numbers are
# converted afterwards with try_cast.  Only the device id keeps its JSON type,
# because an id that is not a string is not valid.
APP_OBJECT_KEYS = ["type", "mid", "uid", "os", "appid", "area", "ch", "vs", "ts",
                   "evid", "pgid", "npgid", "itemid", "msg"]
APP_OBJECT = struct(*[(k, T.VariantType() if k == "mid" else S) for k in APP_OBJECT_KEYS])

ACTIVITY = struct(("id", S), ("time", L))
SEEN_SET = struct(("set_key", S), ("member", S))
CALL = struct(("call1", S), ("call2", S), ("ctime", S), ("duration", S))
CONTACT = struct(("name", S), ("tel", S))
PERSON_KEYS = ["address", "name", "phone", "sex"]
PERSON = struct(*[(k, S) for k in PERSON_KEYS])
SCORE = struct(("banji", S), ("name", S), ("chengji", L))
TEXT_LINE = struct(("line", S))
WORD_LINE = struct(("ts", T.TimestampType()), ("value", S))

DEC = T.DecimalType(16, 2)
SALE_DETAIL = struct(
    ("user_id", S), ("sku_id", S), ("user_gender", S), ("user_age", I), ("user_level", S),
    ("order_price", DEC), ("sku_name", S), ("sku_tm_id", S), ("sku_category1_id", S),
    ("sku_category2_id", S), ("sku_category3_id", S), ("sku_category1_name", S),
    ("sku_category2_name", S), ("sku_category3_name", S), ("spu_id", S), ("sku_num", I),
    ("order_count", I), ("order_amount", DEC), ("dt", S), ("region", S))

# Startup fields carried by the device-day detail.
DETAIL_COLUMNS = ["log_date", "mid", "uid", "os", "area", "ch", "vs", "log_hour", "ts"]
