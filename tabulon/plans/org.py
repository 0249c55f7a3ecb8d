"""Organisation hierarchy: levels, reporting paths, span of control, unreachable employees.

Input ``employees`` has ``employee_id`` (unique), ``first_name``, ``role``, ``manager_id`` (NULL
for the roots) and ``hourly_rate``.

All reports walk the tree by pointer doubling upward: every round squares the "manager of"
function with one self join, so a depth limit of 100 needs 7 rounds instead of one join per
level. Levels and reporting paths carry the steps and names climbed; the span of control
carries subtree sums down the same pointers; unreachable employees carry the smallest id met.
Members of a reporting cycle can never be reached from a root, so they and everyone below them
are absent from the first three.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.session import ensure_checkpoint_dir


def climb(employees: DataFrame, max_depth: int = 100, sep: str = " > ") -> DataFrame:
    """Employees within ``max_depth`` of a root, with ``level`` and ``reporting_path``.

    Pointer doubling upward: each row holds its ``hop`` (initially its manager), the steps
    taken so far and the names from just below ``hop`` down to itself. Every round joins each
    row to its hop's row, doubling the distance jumped; a hop that passes a root becomes NULL,
    which marks the row as placed. After ceil(log2(max_depth + 1)) rounds everything within
    the depth limit is placed. Rows that already lie deeper than the limit are dropped as soon
    as that is known, so paths stay bounded even inside reporting cycles, and rows that never
    reach a root (cycles, orphans, and anything deeper than the limit) are absent. Placed rows
    take no further part in the join (they are only looked up), so the join shrinks every round
    and never gathers the NULL hops of placed rows into one task.
    """
    rounds = math.ceil(math.log2(max_depth + 1)) if max_depth > 0 else 0
    ensure_checkpoint_dir(employees.sparkSession)
    state = employees.select(
        "employee_id", "first_name", "role", "manager_id",
        F.col("manager_id").alias("hop"),
        F.when(F.col("manager_id").isNull(), 0).otherwise(1).alias("level"),
        F.col("first_name").cast("string").alias("reporting_path"),
    )
    for i in range(rounds):
        up = state.select(
            F.col("employee_id").alias("up_id"), F.col("hop").alias("up_hop"),
            F.col("level").alias("up_level"), F.col("reporting_path").alias("up_path"),
        )
        met = F.col("up_id").isNotNull()
        placed = state.where(F.col("hop").isNull())
        moving = state.where(F.col("hop").isNotNull())
        moved = (
            moving.join(up, moving["hop"] == up["up_id"], "left")
            .select(
                "employee_id", "first_name", "role", "manager_id",
                F.when(met, F.col("up_hop")).otherwise(F.col("hop")).alias("hop"),
                F.when(met, F.col("level") + F.col("up_level")).otherwise(F.col("level"))
                .alias("level"),
                F.when(met, F.concat(F.col("up_path"), F.lit(sep), F.col("reporting_path")))
                .otherwise(F.col("reporting_path")).alias("reporting_path"),
            )
            .where(F.col("level") <= max_depth)
        )
        state = placed.unionByName(moved)
        if i % 2 == 1 and i < rounds - 1:
            state = state.checkpoint()
    return state.where(F.col("hop").isNull()).drop("hop")


def org_levels(employees: DataFrame, max_depth: int = 100) -> DataFrame:
    """Each reachable employee's depth below the top, sorted by level then manager."""
    return (
        climb(employees, max_depth)
        .select("employee_id", "first_name", "role", "manager_id", F.col("level").cast("int"))
        .orderBy("level", "manager_id")
    )


def org_paths(employees: DataFrame, sep: str = " > ", max_depth: int = 100) -> DataFrame:
    """Each reachable employee's chain of names from the top down, sorted by level then path."""
    return (
        climb(employees, max_depth, sep)
        .select(
            "employee_id", "first_name", "manager_id", F.col("level").cast("int"),
            "reporting_path",
        )
        .orderBy("level", "reporting_path")
    )


def org_span_of_control(employees: DataFrame) -> DataFrame:
    """Direct reports, all reports below, and their summed hourly rate, per reachable employee.

    Subtree sums by pointer doubling. Round k holds, per employee, its 2^k-th manager up
    (``hop``, NULL once the climb passes a root) and the head count and summed rate of its own
    subtree down to 2^k - 1 levels below it. The subtree down to 2^(k+1) - 1 levels adds, to
    those sums, the sums of every employee whose 2^k-th manager it is, so one grouped sum by
    ``hop`` and one self join per round double the depth covered. Work per round is linear
    in the staff, the number of rounds is logarithmic in the depth, and no employee is paired
    with all of its ancestors, so a long chain costs no more than a flat team. The sums by
    ``hop`` are partial aggregates, so a manager with a third of the organisation below it is
    still spread over all tasks.

    Levels have no gaps, so the climb stops after the first round that places nobody under a
    root, however long reporting cycles would keep moving. Employees whose hop is
    still set at the end never reach a root (reporting cycles, missing managers and everyone
    below them) and are left out; their sums only ever flow to each other.
    """
    spark = employees.sparkSession
    ensure_checkpoint_dir(spark)
    rate = F.coalesce(F.col("hourly_rate"), F.lit(0)).cast("decimal(38,2)")
    state = employees.select(
        "employee_id",
        F.col("manager_id").alias("hop"),
        F.lit(1).cast("bigint").alias("heads"),
        rate.alias("own_rate"),
        rate.alias("team_rate"),
        F.lit(None).cast("bigint").alias("direct_reports"),
    )
    for k in itertools.count():
        below = (
            state.where(F.col("hop").isNotNull())
            .groupBy(F.col("hop").alias("employee_id"))
            .agg(F.sum("heads").alias("add_heads"), F.sum("team_rate").alias("add_rate"))
        )
        grown = state.join(below, "employee_id", "left").select(
            "employee_id", "hop", "own_rate",
            (F.col("heads") + F.coalesce("add_heads", F.lit(0))).alias("heads"),
            (F.col("team_rate") + F.coalesce("add_rate", F.lit(0)))
            .cast("decimal(38,2)").alias("team_rate"),
            (F.coalesce("add_heads", F.lit(0)) if k == 0 else F.col("direct_reports"))
            .cast("bigint").alias("direct_reports"),
        )
        up = state.select(F.col("employee_id").alias("up_id"), F.col("hop").alias("up_hop"))
        placed = grown.where(F.col("hop").isNull()).withColumn("arrived", F.lit(False))
        moving = grown.where(F.col("hop").isNotNull())
        met = F.col("up_id").isNotNull()
        climbed = moving.join(up, moving["hop"] == up["up_id"], "left").select(
            "employee_id",
            F.when(met, F.col("up_hop")).otherwise(F.col("hop")).alias("hop"),
            "heads", "own_rate", "team_rate", "direct_reports",
            (met & F.col("up_hop").isNull()).alias("arrived"),
        )
        state = placed.unionByName(climbed).checkpoint()
        if state.where("arrived").isEmpty():
            break
        state = state.drop("arrived")
    return state.where(F.col("hop").isNull()).select(
        "employee_id",
        "direct_reports",
        (F.col("heads") - 1).alias("total_reports"),
        (F.col("team_rate") - F.col("own_rate")).cast("decimal(38,2)").alias("team_hourly_rate"),
    )


def org_unreachable(employees: DataFrame) -> DataFrame:
    """Employees cut off from the top, with ``reason`` and the id where the upward walk fails.

    ``orphan``: the walk reaches a manager id that is not on file (``blocking_id``).
    ``cycle``: the walk loops; ``blocking_id`` is the smallest employee id on the loop.

    Pointer doubling: round k holds, per employee, its 2^k-th manager up (``hop``) and the
    smallest id among the 2^k employees from itself upward (``low``). A hop that meets a root
    becomes NULL and a hop that meets an unknown id stays on it. After enough rounds to cover
    the longest possible chain (2^k > employees), a NULL hop means reachable, an unknown hop
    names the orphan's missing manager, and any other hop lies on the employee's loop, whose
    own ``low`` then spans the whole loop.
    """
    spark = employees.sparkSession
    emp = employees.select("employee_id", "manager_id")
    rounds = max(1, math.ceil(math.log2(emp.count() + 1)) + 1)
    ensure_checkpoint_dir(spark)
    state = emp.select(
        "employee_id", "manager_id", F.col("manager_id").alias("hop"),
        F.col("employee_id").alias("low"),
    )
    for i in range(rounds):
        up = state.select(
            F.col("employee_id").alias("up_id"), F.col("hop").alias("up_hop"),
            F.col("low").alias("up_low"),
        )
        met = F.col("up_id").isNotNull()
        placed = state.where(F.col("hop").isNull())
        moving = state.where(F.col("hop").isNotNull())
        state = placed.unionByName(moving.join(up, moving["hop"] == up["up_id"], "left").select(
            "employee_id",
            "manager_id",
            F.when(met, F.col("up_hop")).otherwise(F.col("hop")).alias("hop"),
            F.when(met, F.least("low", "up_low")).otherwise(F.col("low")).alias("low"),
        ))
        if i % 2 == 1:
            state = state.checkpoint()
    state = state.checkpoint()
    cut = state.where(F.col("hop").isNotNull())
    loop_low = state.select(F.col("employee_id").alias("loop_id"), F.col("low").alias("loop_low"))
    return cut.join(loop_low, cut["hop"] == loop_low["loop_id"], "left").select(
        "employee_id",
        "manager_id",
        F.when(F.col("loop_id").isNull(), "orphan").otherwise("cycle").alias("reason"),
        F.when(F.col("loop_id").isNull(), F.col("hop")).otherwise(F.col("loop_low"))
        .alias("blocking_id"),
    )

_WALK_SQL = """
WITH RECURSIVE w(employee_id, first_name, role, manager_id, hourly_rate, level, reporting_path,
                 chain) AS (
  SELECT employee_id, first_name, role, manager_id, hourly_rate, 0, first_name, [employee_id]
  FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.first_name, e.role, e.manager_id, e.hourly_rate, w.level + 1,
         w.reporting_path || ' > ' || e.first_name, list_append(w.chain, e.employee_id)
  FROM employees e JOIN w ON e.manager_id = w.employee_id
  WHERE w.level < 100)
"""

ORG_LEVELS_SQL = _WALK_SQL + """
SELECT employee_id, first_name, role, manager_id, level::INT AS level FROM w
ORDER BY level, manager_id
"""

ORG_PATHS_SQL = _WALK_SQL + """
SELECT employee_id, first_name, manager_id, level::INT AS level, reporting_path FROM w
ORDER BY level, reporting_path
"""

ORG_SPAN_OF_CONTROL_SQL = _WALK_SQL + """,
up AS (SELECT unnest(chain[1:len(chain) - 1]) AS boss, hourly_rate FROM w)
SELECT w.employee_id,
       (SELECT count(*) FROM w d WHERE d.manager_id = w.employee_id)::BIGINT AS direct_reports,
       (SELECT count(*) FROM up WHERE up.boss = w.employee_id)::BIGINT AS total_reports,
       coalesce((SELECT sum(hourly_rate) FROM up WHERE up.boss = w.employee_id), 0)
         ::DECIMAL(38,2) AS team_hourly_rate
FROM w
"""


_IDS_PER_BUCKET = 4096


def org_subtree_ranges(employees: DataFrame) -> DataFrame:
    """Number reachable employees so that everyone below a manager is one range of numbers.

    An employee's number is its manager's plus one plus the sizes of the teams of all earlier siblings. So the
    numbers are sums of such offsets along the way to the root, taken by pointer doubling: every round adds the
    offsets of twice as many managers. Sizes of earlier siblings are summed per bucket of employee
    ids first, so that a manager with very many reports is spread over many tasks. Employees who reach no root are absent.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    teams = org_span_of_control(employees).select("employee_id", (F.col("total_reports") + 1).alias("size"))
    staff = employees.select("employee_id", "manager_id").join(teams, "employee_id").withColumn("bucket", F.floor(F.col("employee_id") / _IDS_PER_BUCKET))
    earlier = Window.unboundedPreceding, -1
    before = F.sum("size").over(Window.partitionBy("of", "of_bucket").orderBy("employee_id").rowsBetween(*earlier))
    buckets = staff.groupBy(F.col("manager_id").alias("of"), F.col("bucket").alias("of_bucket")).agg(F.sum("size").alias("held"))
    buckets = buckets.withColumn("ahead", F.sum("held").over(Window.partitionBy("of").orderBy("of_bucket").rowsBetween(*earlier))).drop("held")
    same = F.col("manager_id").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("of_bucket"))
    offset = F.coalesce("ahead", F.lit(0)) + F.coalesce(before, F.lit(0)) + 1
    state = staff.join(buckets, same).select("employee_id", "size", F.col("manager_id").alias("hop"), offset.alias("number")).checkpoint()
    while not state.where("hop is not null").isEmpty():
        up = state.select(F.col("employee_id").alias("up_id"), F.col("hop").alias("up_hop"), F.col("number").alias("up_number"))
        moving = state.where("hop is not null").join(up, F.col("hop") == F.col("up_id"))
        moved = moving.select("employee_id", "size", F.col("up_hop").alias("hop"), (F.col("number") + F.col("up_number")).alias("number"))
        state = state.where("hop is null").union(moved).checkpoint()
    return state.select("employee_id", F.col("number").alias("range_start"), (F.col("number") + F.col("size") - 1).alias("range_end"))
