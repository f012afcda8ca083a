"""Repair damaged conversations with the cheapest edits that make the roles alternate.

A repaired conversation is empty or has an optional system turn and then pairs of user and assistant. Turns may be kept (K, free),
given the role that fits (R, 1), deleted (D, 2) or inserted without text (I, 5). Blank and repeated turns must go; a truncated one
costs 5 more unless it goes. Of the cheapest repairs, the one whose letters come first in ASCII order is taken.

The search is a Viterbi search from the end to the start. Its state is the role last written; a cost vector holds, for each state,
the cost of the rest. A long conversation is cut into stretches, which start at once from a guessed vector. Passes then
run a stretch again from the vector that the next stretch really has, until the new vectors differ from the earlier
ones only by a constant. From there on the costs found before hold. The costs then lead a trace from start to end.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text
from scorelake.session import written

WHITE = " \t\n\x0b\f\r"
ROLES = "sua"  # initials of system, user and assistant; any other role has the next number
SOUND, TRUNCATED, BLANK, REPEATED = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FITTING = {(NOTHING, 0): SYSTEM, (NOTHING, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
AT_END = (0, 10, 5, 0)  # cost of the turns still to insert
LEGAL = {(0, 1), (1, 2), (2, 1)}

Vector = tuple[int, ...]


def moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: (letter, cost, state after it). ``code`` is 4 * fault + role."""
    fault, role = divmod(code, 4)
    found = [("D", 2, state)]
    if fault in (SOUND, TRUNCATED):
        extra = 5 if fault == TRUNCATED else 0
        if (state, role) in FITTING:
            found.append(("K", extra, FITTING[state, role]))
        found.append(("R", 1 + extra, FOLLOWING[state]))
    return found


@lru_cache(maxsize=None)
def before(code: int, after: Vector) -> Vector:
    """Cost vector before a turn from the one after it. Vectors without their constant are few, so all results are kept."""
    costs = [min(cost + after[to] for _, cost, to in moves(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, 5 + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def passed(code: int, after: Vector) -> Vector:
    """As ``before``, less the least cost: vectors that differ only by a constant become equal."""
    costs = before(code, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edits(code: int, after: Vector, state: int) -> tuple[str, int, int]:
    """Letters of the cheapest edits at a turn, first in ASCII order, with the state after it and their cost."""
    costs, letters, total = before(code, after), "", 0
    while not letters or letters[-1] == "I":
        options = sorted([*moves(code, state), ("I", 5, FOLLOWING[state])])
        letter, cost, to = next(o for o in options if o[1] + (costs if o[0] == "I" else after)[o[2]] == costs[state])
        letters, total, state = letters + letter, total + cost, to
    return letters, state, total


def run_back(codes: bytes, after: Vector, old: Vector | None = None, known: Vector | None = None) -> Vector:
    """Cost vector at the start of a stretch. ``known`` is the one found from ``old``; once both runs agree, it holds."""
    for code in reversed(codes):
        after = passed(code, after)
        if old is not None:
            old = passed(code, old)
            if old == after:
                return known
    return after


def trace(codes: bytes, after: Vector, state: int, last: bool) -> tuple[str, int, int, list[dict]]:
    """Letters, cost, last state and new turns of a stretch: ``row`` is the place of the turn used, ``role`` its new role."""
    vectors = [after]
    for code in reversed(codes[1:]):
        vectors.append(passed(code, vectors[-1]))
    letters, total, turns = [], 0, []
    for row, (code, ahead) in enumerate(zip(codes, reversed(vectors))):
        made, to, cost = edits(code, ahead, state)
        for letter in made[:-1]:
            state = FOLLOWING[state]
            turns.append({"row": None, "role": NAMES[state]})
        if made[-1] != "D":
            turns.append({"row": row, "role": NAMES[to] if made[-1] == "R" else None})
        letters.append(made)
        state, total = to, total + cost
    while last and AT_END[state]:
        state, total = FOLLOWING[state], total + 5
        letters.append("I")
        turns.append({"row": None, "role": NAMES[state]})
    return "".join(letters), total, state, turns


def text_mark(role: Column, text: Column) -> Column:
    """A digest that tells turns with different roles or texts apart."""
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def coded_turns(turns: DataFrame) -> DataFrame:
    """One row a turn with its order, its first fault and the digest of its content, but not the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = F.rtrim(text, F.lit(WHITE))
    fault = F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.instr(F.lit(ROLES), F.left(role, F.lit(1)))
    kind = F.when((role == "") | (initial == 0), len(ROLES)).otherwise(initial - 1)
    rows = turns.select("conv_id", "turn", kind.alias("kind"), fault.alias("fault"), text_mark(role, text).alias("mark"))
    same = rows.groupBy("conv_id", "turn", "kind", "fault", "mark").agg(F.count("*").alias("copies"))
    first = same.groupBy("conv_id", "mark").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("_conv"), F.col("mark").alias("_mark"), F.col("first.turn").alias("_turn"))
    known = same.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")) & F.col("turn").eqNullSafe(F.col("_turn")), "left")
    each = known.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    repeated = (F.col("fault") != BLANK) & (F.col("_mark").isNull() | (F.col("copy") > 1))
    code = F.when(repeated, REPEATED).otherwise(F.col("fault")) * 4 + F.col("kind")
    return each.select("conv_id", "turn", "kind", "mark", "copy", code.alias("code"))


def stretches(turns: DataFrame, parts: int) -> DataFrame:
    """The turns of each conversation within each of ``parts`` ranges of the whole order, so no row grows with one conversation.

    ``last`` marks a conversation's last stretch, ``cut`` one of several, ``previous`` is the code of the turn before it.
    """
    order = ["conv_id", "turn", "kind", "mark", "copy"]
    placed = coded_turns(turns).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = written(placed.select("conv_id", "mark", "code", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "ordered-turns")
    runs = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "code", "mark"))).alias("rows"))
    ends = placed.groupBy("conv_id", "part").agg(F.max_by("code", "place").alias("code"))
    w = Window.partitionBy("conv_id").orderBy("part")
    ends = ends.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.lag("code").over(w).alias("previous"), F.lead("part").over(w).isNull().alias("last"))
    joined = runs.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    return joined.select("conv_id", "part", "previous", "last", (~F.col("last") | F.col("previous").isNotNull()).alias("cut"),
                         F.col("rows.code").alias("codes"), F.col("rows.mark").alias("marks"))


def settled(cut: DataFrame) -> DataFrame:
    """Stretches of divided conversations with the true cost vector ``after`` them and the state they are entered with."""
    fields = "start array<int>"
    keep = ["conv_id", "part", "codes", "after"]
    row = F.struct("codes", "after", "old", "start")
    vector = lambda v: None if v is None else tuple(v)
    run = lambda rows: [[run_back(bytes(r["codes"]), vector(r["after"]), vector(r["old"]), vector(r["start"])) for r in rows]]
    none = F.lit(None).cast("array<int>")
    guess = cut.select("conv_id", "part", "codes", F.array(*map(F.lit, AT_END)).alias("after"), none.alias("old"), none.alias("start"))
    found = written(append_from_text(guess, row, keep, fields, run), "first-costs")
    w = Window.partitionBy("conv_id").orderBy("part")
    while True:
        starts = found.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.lead("start").over(w).alias("next"))
        both = found.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))).drop("_conv", "_part")
        stale = F.coalesce(F.col("next") != F.col("after"), F.lit(False))
        if both.where(stale).isEmpty():
            break
        again = both.where(stale).select("conv_id", "part", "codes", F.col("next").alias("after"), F.col("after").alias("old"), "start")
        found = written(both.where(~stale).select(*keep, "start").unionByName(append_from_text(again, row, keep, fields, run)), "mended-costs")
    exits = lambda rows: [[[trace(bytes(r["codes"]), tuple(r["after"]), state, False)[2] for state in range(4)] for r in rows]]
    ways = append_from_text(found, F.struct("codes", "after"), ["conv_id", "part", "after"], "exits array<int>", exits)
    earlier = F.collect_list("exits").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return ways.select("conv_id", "part", "after", F.aggregate(earlier, F.lit(NOTHING), lambda state, way: way[state]).alias("entry"))


def plan_repairs(turns: DataFrame, parts: int | None = None) -> DataFrame:
    """The cheapest edits for conversations given as rows of conv_id, turn, role and text, written once.

    Turns are taken by ``turn``, null first; those of one turn by role (system, user, assistant, others), then by a digest. A null role
    or text counts as empty, and rows without conv_id form one conversation. One row a stretch of a conversation: ``part`` (in order), ``audit``
    (letters), ``cost``, numbers of ``blank``, ``duplicate``, ``truncated`` turns and of ``illegal`` neighbours, and ``turns`` (digest
    of the content used, null for an inserted turn, and new role, null if kept). ``parts`` is the number of ranges worked on at once.
    """
    parts = parts or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = written(stretches(turns, parts), "stretches")
    whole = runs.where(~F.col("cut")).withColumns({"after": F.array(*map(F.lit, AT_END)), "entry": F.lit(NOTHING)})
    cut = runs.where("cut")
    if not cut.isEmpty():
        known = settled(cut).withColumnsRenamed({"conv_id": "_conv", "part": "_part"})
        joined = cut.join(known, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
        whole = whole.unionByName(joined.drop("_conv", "_part"))

    def compute(rows: list[dict]) -> list[list]:
        made = []
        for row in rows:
            codes = bytes(row["codes"])
            letters, cost, _, turns = trace(codes, tuple(row["after"]), row["entry"], row["last"])
            faults = [code // 4 for code in codes]
            roles = [code % 4 for code in ([] if row["previous"] is None else [row["previous"]]) + list(codes)]
            illegal = sum(pair not in LEGAL for pair in zip(roles, roles[1:]))
            used = [{"mark": None if t["row"] is None else row["marks"][t["row"]], "role": t["role"]} for t in turns]
            made.append((letters, cost, *(faults.count(f) for f in (BLANK, REPEATED, TRUNCATED)), illegal, used))
        return [list(column) for column in zip(*made)]

    fields = "audit string, cost long, blank long, duplicate long, truncated long, illegal long, turns array<struct<mark: string, role: string>>"
    row = F.struct("codes", "marks", "previous", "last", "after", "entry")
    return written(append_from_text(whole, row, ["conv_id", "part"], fields, compute), "repairs")


def repair_report(plan: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cost of its repair and the letters of all edits."""
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda s: s["audit"]), "")
    return plan.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], audit.alias("audit"))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, part and place (their order), role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = turns.select(F.col("conv_id").alias("_conv"), text_mark(role, text).alias("_mark"), role.alias("_role"), text.alias("_text"))
    texts = texts.groupBy("_conv", "_mark").agg(F.first("_role").alias("_role"), F.first("_text").alias("_text"))
    new = plan.select("conv_id", "part", F.posexplode("turns").alias("place", "made")).select("conv_id", "part", "place", "made.*")
    used = new.where("mark IS NOT NULL").join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")))
    used = used.select("conv_id", "part", "place", F.coalesce("role", "_role").alias("role"), F.col("_text").alias("text"))
    return used.unionByName(new.where("mark IS NULL").select("conv_id", "part", "place", "role", F.lit("").alias("text")))
