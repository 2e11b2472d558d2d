"""Schemas for the source and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_log_schema(table_schema: StructType) -> StructType:
    return StructType([*CHANGE_HEADER, *table_schema])


USER_TYPE = _build_schema(id=BIGINT, name=TEXT)

FAM = _build_schema(
    id=TEXT,
    last_name=TEXT,
    fam_city=TEXT,
    fam_state=TEXT,
    fam_country=TEXT,
    fam_zip=TEXT,
    fam_wedding_date=DATE,
    created_at=TIMESTAMP,
)

PERSON = _build_schema(
    id=TEXT,
    user_type_id=BIGINT,
    fam_id=TEXT,
    title=TEXT,
    first_name=TEXT,
    middle_name=TEXT,
    last_name=TEXT,
    member_status=TEXT,
    gender=TEXT,
    dob=TEXT,
    race=TEXT,
    highest_qualification=TEXT,
    zip=TEXT,
    state=TEXT,
    country=TEXT,
    country_code=TEXT,
    city=TEXT,
    volunteer_type=TEXT,
    profession=TEXT,
    job_title=TEXT,
    hobbies=TEXT,
    grade=TEXT,
    employment_status=TEXT,
    membership_date=DATE,
    conversion_date=DATE,
    professional_interests=TEXT,
    industry=TEXT,
    join_date=DATE,
    how_join=TEXT,
    baptism_date=TEXT,
    spiritual_challenge=TEXT,
    spiritual_need=TEXT,
    is_flag=BOOLEAN,
)

PROCESS = _build_schema(
    id=TEXT,
    process_name=TEXT,
    process_type=TEXT,
    process_status=TEXT,
    process_actual_starttime=TIMESTAMP,
    process_actual_endtime=TIMESTAMP,
)

TASK = _build_schema(
    id=TEXT,
    process_id=TEXT,
    task_type=TEXT,
    task_priority=TEXT,
    task_status=TEXT,
    task_date_created=TIMESTAMP,
    task_actual_startdate=TIMESTAMP,
    task_actual_enddate=TIMESTAMP,
    task_date_completed=TIMESTAMP,
)

TASK_ASSIGNEE = _build_schema(task_id=TEXT, followup_user=TEXT, followup_user_role=TEXT)

PERSON_ACTIVITY = _build_schema(
    activity_id=BIGINT,
    person_id=TEXT,
    kind=TEXT,
    amount=BIGINT,
    occurred_at=TIMESTAMP,
    recorded_at=TIMESTAMP,
)

CHANGE_HEADER = _build_schema(
    change_id=BIGINT, extract_date=DATE, changed_at=TIMESTAMP, is_deleted=BOOLEAN
)

SOURCE_SCHEMAS = {
    "user_type": USER_TYPE,
    "fam": FAM,
    "person": PERSON,
    "process": PROCESS,
    "task": TASK,
    "task_assignee": TASK_ASSIGNEE,
    "person_activity": PERSON_ACTIVITY,
    "fam_changes": _build_change_log_schema(FAM),
    "person_changes": _build_change_log_schema(PERSON),
    "process_changes": _build_change_log_schema(PROCESS),
    "task_changes": _build_change_log_schema(TASK),
    "task_assignee_changes": _build_change_log_schema(TASK_ASSIGNEE),
}

ADDRESS_COLUMNS = ["zip", "state", "country", "country_code", "city"]
ASSIGNMENT_KEY = ["task_id", "followup_user"]

FAM_DIM = _build_schema(
    fam_key=BIGINT,
    fam_id=TEXT,
    fam_name=TEXT,
    no_fam_members=BIGINT,
    fam_city=TEXT,
    fam_state=TEXT,
    fam_country=TEXT,
    fam_wedding_date=DATE,
    fam_date_created=TIMESTAMP,
    load_date=DATE,
)

GEOGRAPHY_DIM = _build_schema(
    geography_key=BIGINT,
    state_province=TEXT,
    zipcode=TEXT,
    country_code=TEXT,
    country_name=TEXT,
    load_date=DATE,
)

FAM_GEOGRAPHY_DIM = _build_schema(
    fam_id=TEXT,
    fam_name=TEXT,
    no_fam_members=BIGINT,
    geography_key=BIGINT,
    fam_city=TEXT,
    fam_wedding_date=DATE,
    fam_date_created=TIMESTAMP,
    load_date=DATE,
)

PERSON_DIM = _build_schema(
    person_key=BIGINT,
    id=TEXT,
    title=TEXT,
    fullname=TEXT,
    user_type=TEXT,
    member_status=TEXT,
    fam_key=BIGINT,
    volunteer_status=BOOLEAN,
    gender=TEXT,
    dob=DATE,
    race=TEXT,
    highest_qualification=TEXT,
    per_age=INT,
    per_age_interval=TEXT,
    employment_status=TEXT,
    membership_date=DATE,
    kid_class=TEXT,
    per_profession=TEXT,
    job_title=TEXT,
    per_hobbies=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    country_code=TEXT,
    conversion_date=DATE,
    interests=TEXT,
    per_industry=TEXT,
    per_join_date=DATE,
    how_join=TEXT,
    baptism_status=BOOLEAN,
    spiritual_challenge=TEXT,
    spiritual_need=TEXT,
    spiritual_maturity=TEXT,
    flag_status=BOOLEAN,
    load_date=DATE,
)

PROCESS_TASK_DIM = _build_schema(
    process_key=BIGINT,
    process_name=TEXT,
    process_type=TEXT,
    process_duration=DOUBLE,
    process_status=TEXT,
    task_id=TEXT,
    task_type=TEXT,
    task_priority=TEXT,
    task_status=TEXT,
    task_duration=DOUBLE,
    followup_user=TEXT,
    followup_user_role=TEXT,
    task_date_created=TIMESTAMP,
    task_date_completed=TIMESTAMP,
    load_date=DATE,
    updated_at=DATE,
)

PERSON_FACT = _build_schema(
    person_fact_key=BIGINT,
    date_key=INT,
    person_key=BIGINT,
    no_of_days_sincejoined=INT,
    no_of_testimony=BIGINT,
    no_of_service_rqst=BIGINT,
    amount_pledged=BIGINT,
    load_date=DATE,
)
