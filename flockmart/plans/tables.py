"""Warehouse table definitions: keys, build functions and load order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flockmart import schemas
from flockmart.plans import calendar, dimensions, facts, kpis
from flockmart.plans.extract import Extract
from flockmart.quality.constraints import Rule
from flockmart.schemas import ASSIGNMENT_KEY
from flockmart.scratch import Scratch
from flockmart.sources.base import Store


@dataclass(frozen=True)
class LoadOptions:
    """Options that control what a load writes and how it runs.

    Attributes:
        extended_kpis: Include the twelve extended KPIs in the daily snapshot.
        labels: The task type and status values that the extended KPIs filter on.
        measures_seed: Seed for generating placeholder person fact measures when the source has
            no ``person_activity`` table.
        concurrent: Load independent dimensions concurrently, which keeps the cluster busy while
            one of them waits on straggler tasks. Ignored when the source or target is a
            database.
        rules: Column validation rules for source tables that have an ``id``. Invalid rows are
            excluded from the load and written to ``<source table>_quarantine`` with the reasons.
        refuses_violations: Fail before writing anything if any row violates a rule.
    """

    extended_kpis: bool = False
    labels: kpis.TaskLabels = kpis.DEFAULT_LABELS
    measures_seed: int | None = None
    concurrent: bool = False
    rules: Mapping[str, Sequence[Rule]] = field(default_factory=dict)
    refuses_violations: bool = False


@dataclass(frozen=True)
class LoadContext:
    """Inputs for building a table: the source extract, upstream warehouse tables and load date."""

    extract: Extract
    warehouse: Store
    day: date
    options: LoadOptions
    scratch: Scratch | None = None


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse table.

    Attributes:
        natural_key: The columns used to match incoming rows to existing rows.
        build: Builds the rows for the load date, without the surrogate key.
        schema: The target schema, if it differs from the output of ``build``.
        surrogate_key: The dense surrogate key assigned on first insert, if any.
        is_summary: Whether the result is small but expensive to compute, and is therefore
            materialised once before being validated and written.
        widen: Adds the remaining columns when ``build`` returns only those needed for filtering.
            Lookups and key assignment then run on narrow rows, and the wide rows are joined once.
        complete: Adds the remaining columns through lookups that also filter rows. Existing keys
            are looked up before this step, and new keys are assigned after it.
        person_column: The person id column, used to exclude erased people.
        source: The source table with the same key, whose layout is reused when resolving keys.
    """

    name: str
    natural_key: list[str]
    build: Callable[[LoadContext], DataFrame]
    schema: StructType | None = None
    surrogate_key: str | None = None
    is_summary: bool = False
    widen: Callable[[LoadContext, DataFrame], DataFrame] | None = None
    complete: Callable[[LoadContext, DataFrame], DataFrame] | None = None
    person_column: str | None = None
    source: str | None = None


def build_kpi_snapshot(
    warehouse: Store, as_of: date, options: LoadOptions
) -> DataFrame:
    """Build the KPI snapshot row for ``as_of`` from the warehouse dimensions."""
    people = warehouse.read("person_dim")
    families = warehouse.read("fam_dim")
    if not options.extended_kpis:
        return kpis.church_fact(people, families, as_of)
    tasks = warehouse.read("process_task_dim")
    return kpis.build_extended_church_fact(
        people, families, tasks, as_of, options.labels
    )


def _build_date_dim(ctx: LoadContext) -> DataFrame:
    return calendar.build_date_dim(ctx.warehouse.spark)


def _build_geography_dim(ctx: LoadContext) -> DataFrame:
    return dimensions.build_geography_dim(
        ctx.extract["person"], ctx.extract["fam"], ctx.day
    )


def _build_fam_geography_dim(ctx: LoadContext) -> DataFrame:
    source = ctx.extract
    geography = ctx.warehouse.read("geography_dim")
    return dimensions.build_fam_geography_dim(
        source["fam"], source["person"], geography, ctx.day
    )


def _build_fam_dim(ctx: LoadContext) -> DataFrame:
    return dimensions.fam_dim(ctx.extract["fam"], ctx.extract["person"], ctx.day)


def _select_loadable_people(ctx: LoadContext) -> DataFrame:
    source = ctx.extract
    fam_keys = ctx.warehouse.read("fam_dim").select("fam_id", "fam_key")
    people = source["person"].select("id", "user_type_id", "fam_id")
    loadable = dimensions.filter_loadable_people(
        people, source["user_type"], fam_keys, ctx.scratch
    )
    return loadable.select("id", "user_type", "fam_key")


def _build_person_dim(ctx: LoadContext, loadable: DataFrame) -> DataFrame:
    return dimensions.clean_people(
        ctx.extract.by_key("person").join(loadable, "id"), ctx.day
    )


def _build_assignment_pairs(ctx: LoadContext) -> DataFrame:
    return dimensions.deduplicate_assignments(ctx.extract.by_key("task_assignee"))


def _build_process_task_dim(ctx: LoadContext, pairs: DataFrame) -> DataFrame:
    process = ctx.extract["process"]
    task = ctx.extract["task"]
    return dimensions.process_task_dim(pairs, process, task, ctx.day, ctx.scratch)


def _build_person_fact(ctx: LoadContext) -> DataFrame:
    people = ctx.warehouse.read("person_dim")
    if ctx.options.measures_seed is None:
        measures = facts.aggregate_activity_measures(
            ctx.extract["person_activity"], ctx.day
        )
    else:
        measures = facts.generate_seeded_measures(people, ctx.options.measures_seed)
    return facts.build_person_fact(people, measures, ctx.day)


def _build_church_fact(ctx: LoadContext) -> DataFrame:
    return build_kpi_snapshot(ctx.warehouse, ctx.day, ctx.options)


DATE_DIM = TableSpec("date_dim", ["date_key"], _build_date_dim)
GEOGRAPHY_DIM = TableSpec(
    "geography_dim",
    ["state_province"],
    _build_geography_dim,
    schemas.GEOGRAPHY_DIM,
    "geography_key",
    is_summary=True,
)
FAM_GEOGRAPHY_DIM = TableSpec(
    "fam_geography_dim", ["fam_id"], _build_fam_geography_dim, schemas.FAM_GEOGRAPHY_DIM
)
FAM_DIM = TableSpec(
    "fam_dim", ["fam_id"], _build_fam_dim, schemas.FAM_DIM, "fam_key", source="fam"
)
PERSON_DIM = TableSpec(
    "person_dim",
    ["id"],
    _select_loadable_people,
    schemas.PERSON_DIM,
    "person_key",
    widen=_build_person_dim,
    person_column="id",
    source="person",
)
PROCESS_TASK_DIM = TableSpec(
    "process_task_dim",
    ASSIGNMENT_KEY,
    _build_assignment_pairs,
    schemas.PROCESS_TASK_DIM,
    "process_key",
    complete=_build_process_task_dim,
    person_column="followup_user",
    source="task_assignee",
)
PERSON_FACT = TableSpec(
    "person_fact", ["person_key"], _build_person_fact, schemas.PERSON_FACT
)
CHURCH_FACT = TableSpec(
    "church_fact", ["date_key"], _build_church_fact, is_summary=True
)

# Load order. Each dimension depends on the previous one in its chain, and facts are loaded last.
DIMENSION_CHAINS = (
    (DATE_DIM,),
    (GEOGRAPHY_DIM, FAM_GEOGRAPHY_DIM),
    (FAM_DIM, PERSON_DIM),
    (PROCESS_TASK_DIM,),
)
FACTS = (PERSON_FACT, CHURCH_FACT)
TABLE_NAMES = tuple(
    table.name for chain in (*DIMENSION_CHAINS, FACTS) for table in chain
)

# Common table selections: the full star schema, daily refresh tables, and the snapshot with its inputs.
STAR_SCHEMA_TABLES = (
    "date_dim",
    "fam_dim",
    "person_dim",
    "process_task_dim",
    "person_fact",
    "church_fact",
)
DAILY_TABLES = STAR_SCHEMA_TABLES[1:]
MEMBERSHIP_TABLES = ("fam_dim", "person_dim", "church_fact")
