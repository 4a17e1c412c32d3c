"""Column layout of the ad log and the device-ID conventions shared by every job.

The ad log is one flat record per request, impression or click.  Raw log
lines carry these 85 fields positionally, comma separated, in exactly this
order; the typed table keeps the same names and order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log fields in positional order, with their stored types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("longing", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]
AD_LOG_FIELD_COUNT = len(AD_LOG_FIELDS)
NUMERIC_FIELDS: list[tuple[str, str]] = [(n, t) for n, t in AD_LOG_FIELDS if t != "string"]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

# Device-ID columns in priority order, each with the prefix used for the
# primary user ID of a profile and the short prefix used for identity-graph
# vertices (the short prefix has one space after the colon).
DEVICE_ID_COLUMNS: list[tuple[str, str, str]] = [
    ("imei", "IM:", "IM: "),
    ("mac", "mac:", "MC: "),
    ("openudid", "openudid:", "OD: "),
    ("androidid", "androidid:", "AD: "),
    ("idfa", "idfa:", "ID: "),
    ("imeimd5", "IMmd5:", "IMM: "),
    ("macmd5", "macmd5:", "MCM: "),
    ("openudidmd5", "openudidmd5:", "ODM: "),
    ("androididmd5", "androididmd5:", "ADM: "),
    ("idfamd5", "idfamd5:", "IDM: "),
    ("imeisha1", "IMsha1:", "IMS: "),
    ("macsha1", "macsha1:", "MCS: "),
    ("openudidsha1", "openudidsha1:", "ODS: "),
    ("androididsha1", "androididsha1:", "ADS: "),
    ("idfasha1", "idfasha1:", "IDS: "),
]

ID_COLUMN_NAMES: list[str] = [c for c, _, _ in DEVICE_ID_COLUMNS]
