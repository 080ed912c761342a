"""Schema and column groups for the deed tables."""

from typing import NamedTuple


class Field(NamedTuple):
    """A deed column definition: table column name, Spark data type and CSV header."""

    name: str
    data_type: str
    header: str


# Deed columns in file order, with their Chinese CSV headers.
FIELDS = (
    Field("district", "bigint", "所属区域"),
    Field("neighborhood", "string", "街区"),
    Field("address", "string", "地址"),
    Field("building_type", "string", "建筑类型"),
    Field("tax_class", "string", "税收级别"),
    Field("easement", "string", "地役权"),
    Field("apartment_no", "string", "公寓号"),
    Field("zip_code", "bigint", "邮编"),
    Field("residential_units", "bigint", "居住单元"),
    Field("commercial_units", "bigint", "商业单元"),
    Field("total_units", "bigint", "总单元"),
    Field("land_sqft", "string", "土地平方英尺"),
    Field("gross_sqft", "string", "总平方英尺"),
    Field("year_built", "bigint", "修建年份"),
    Field("sale_price", "string", "出售价格"),
    Field("sale_date", "string", "出售日期"),
)

ROW_ID = "row_id"
PRICE = "sale_price"
PRICE_HEADER = next(field.header for field in FIELDS if field.name == PRICE)

# The price is the prediction target, so only the training data includes it.
LAYOUTS = {
    "train": FIELDS,
    "test": tuple(field for field in FIELDS if field.name != PRICE),
}

COLUMNS = tuple(field.name for field in FIELDS)

# Areas and prices are read as strings because the source files use a dash for missing values.
NUMERIC_STRING_COLUMNS = ("land_sqft", "gross_sqft", PRICE)
NUMERIC_COLUMNS = tuple(
    field.name
    for field in FIELDS
    if field.data_type == "bigint" or field.name in NUMERIC_STRING_COLUMNS
)

# All numeric property attributes, including those the models do not use.
MEASURES = tuple(name for name in NUMERIC_COLUMNS if name != PRICE)

# Model features, and the columns excluded because they are weak predictors of price.
NUMERIC_FEATURES = (
    "district",
    "zip_code",
    "residential_units",
    "total_units",
    "gross_sqft",
    "year_built",
)
CATEGORICALS = ("neighborhood", "address", "building_type", "tax_class", "apartment_no")
UNUSED_COLUMNS = ("commercial_units", "land_sqft", "easement", "sale_date")

# All categorical string columns, including those the models do not use.
DESCRIPTORS = (
    "neighborhood",
    "address",
    "building_type",
    "tax_class",
    "easement",
    "apartment_no",
)

# Columns whose missing values are imputed with the mode.
MODE_IMPUTED_COLUMNS = (
    "total_units",
    "residential_units",
    "zip_code",
    "year_built",
    "apartment_no",
)

# Prices outside these inclusive bounds count as outliers.
PRICE_RANGE = (100.0, 5_000_000_000.0)
