"""Loan table names, primary and foreign keys, and the application schema."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from riskloom.operators.integrity import DeclaredKeys, ForeignKey

APPLICANT_ID = "sk_id_curr"
BUREAU_CREDIT_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
# 1 if the applicant later had payment difficulties, otherwise 0.
LABEL = "target"

LABELLED, UNLABELLED = APPLICATION_TABLES = ("application_train", "application_test")
SERVICING_TABLES = ("pos_cash_balance", "credit_card_balance", "installments_payments")
HISTORY_TABLES = ("bureau", "bureau_balance", "previous_application", *SERVICING_TABLES)
LOAN_TABLES = (*APPLICATION_TABLES, *HISTORY_TABLES)

LOAN_KEYS = DeclaredKeys(
    primary={
        LABELLED: APPLICANT_ID,
        UNLABELLED: APPLICANT_ID,
        "bureau": BUREAU_CREDIT_ID,
        "previous_application": PREVIOUS_LOAN_ID,
    },
    foreign=[
        ForeignKey("bureau", APPLICANT_ID, "spine"),
        ForeignKey("previous_application", APPLICANT_ID, "spine"),
        *(ForeignKey(table, APPLICANT_ID, "spine") for table in SERVICING_TABLES),
        *(
            ForeignKey(table, PREVIOUS_LOAN_ID, "previous_application")
            for table in SERVICING_TABLES
        ),
        ForeignKey("bureau_balance", BUREAU_CREDIT_ID, "bureau"),
    ],
    unions={"spine": APPLICATION_TABLES},
)

# Time columns are offsets from the application date; negative values are in the past.
DAYS_PER_YEAR = 365.25
NOT_APPLICABLE_DAYS = 365243

# Event-time columns of each history table. No value should fall after the application date.
HISTORY_TIME_COLUMNS = {
    "bureau": ["days_credit"],
    "previous_application": ["days_decision"],
    "pos_cash_balance": ["months_balance"],
    "credit_card_balance": ["months_balance"],
    "installments_payments": ["days_instalment", "days_entry_payment"],
}

# Column types that override schema inference during ingestion.
DECLARED_TYPES = {"emergencystate_mode": "string"}

_DWELLING_MEASURES = (
    """apartments basementarea years_beginexpluatation years_build commonarea
    elevators entrances floorsmax floorsmin landarea livingapartments livingarea
    nonlivingapartments nonlivingarea""".split()
)
_ADDRESS_MISMATCHES = [("reg", "live"), ("reg", "work"), ("live", "work")]
_ENQUIRY_PERIODS = ["hour", "day", "week", "mon", "qrt", "year"]
_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()

# Raw application fields in source column order, excluding the id and label.
_APPLICATION_FIELDS = [
    (_TEXT, ["name_contract_type", "code_gender", "flag_own_car", "flag_own_realty"]),
    (_WHOLE, ["cnt_children"]),
    (_REAL, ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]),
    (_TEXT, ["name_type_suite", "name_income_type", "name_education_type"]),
    (_TEXT, ["name_family_status", "name_housing_type"]),
    (_REAL, ["region_population_relative"]),
    (_WHOLE, ["days_birth", "days_employed"]),
    (_REAL, ["days_registration"]),
    (_WHOLE, ["days_id_publish"]),
    (_REAL, ["own_car_age"]),
    (_WHOLE, ["flag_mobil", "flag_emp_phone", "flag_work_phone", "flag_cont_mobile"]),
    (_WHOLE, ["flag_phone", "flag_email"]),
    (_TEXT, ["occupation_type"]),
    (_REAL, ["cnt_fam_members"]),
    (_WHOLE, ["region_rating_client", "region_rating_client_w_city"]),
    (_TEXT, ["weekday_appr_process_start"]),
    (_WHOLE, ["hour_appr_process_start"]),
    (
        _WHOLE,
        [f"{left}_region_not_{right}_region" for left, right in _ADDRESS_MISMATCHES],
    ),
    (_WHOLE, [f"{left}_city_not_{right}_city" for left, right in _ADDRESS_MISMATCHES]),
    (_TEXT, ["organization_type"]),
    (_REAL, ["ext_source_1", "ext_source_2", "ext_source_3"]),
    (
        _REAL,
        [f"{m}_{stat}" for stat in ("avg", "mode", "medi") for m in _DWELLING_MEASURES],
    ),
    (_TEXT, ["fondkapremont_mode", "housetype_mode"]),
    (_REAL, ["totalarea_mode"]),
    (_TEXT, ["wallsmaterial_mode", "emergencystate_mode"]),
    (
        _REAL,
        [
            f"{kind}_{days}_cnt_social_circle"
            for days in (30, 60)
            for kind in ("obs", "def")
        ],
    ),
    (_REAL, ["days_last_phone_change"]),
    (_WHOLE, [f"flag_document_{number}" for number in range(2, 22)]),
    (_REAL, [f"amt_req_credit_bureau_{period}" for period in _ENQUIRY_PERIODS]),
]
APPLICATION_SCHEMA = StructType(
    [
        StructField(name, data_type)
        for data_type, names in _APPLICATION_FIELDS
        for name in names
    ]
)
