"""Personal data in texts: fixed formats, and identifiers found by their context.

Formats find e-mail addresses, IP addresses, card and phone numbers.  These seed
entities induce lexical patterns, the words before them.  Patterns and the values
that occur in them form a graph: a pattern is trusted as far as its values are,
and a value as far as its patterns are, over several rounds.  Values of trusted
patterns are added, such as a phone number without its country code after "phone:".
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import stored
from tessera.session import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_VALUES = 5  # different values that a pattern needs to be trusted
MIN_TRUST = 0.9
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS = re.compile(r"(?<!\S)[^\s@]*+@\S*")
# Digits, alone or in groups that blanks, dots, brackets, slashes or hyphens join.
_NUMBER = re.compile(r"(?<![\w@.+-])\(?[0-9]++(?:[\x20().+/-]{1,3}[0-9]++)*+(?![\w@])")
_EDGE = "\"'()[]{}<>,;:.!?*#$%&|="
_AROUND = 80  # characters before a value in which its neighbouring words are sought


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Like a search for local part and domain, but in time linear in the text."""
    found, least, at = [], 0, text.find("@")
    while at >= 0:
        before = text[least:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        least = match.end() if match else at + 1
        at = text.find("@", least)
    return found


def base_entities(text: str) -> list[tuple[str, int, int]]:
    """Entities of a fixed format as (kind, start, end), by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]


def _possible(value: str) -> list[str]:
    """Kinds that a value without a fixed format may be."""
    n = len(_digits(value))
    if "@" in value.strip("@"):
        return ["email"]
    return [kind for kind, low, high in (("phone", 7, 15), ("card", 12, 19)) if low <= n <= high]


def _patterns(text: str, start: int) -> list[str]:
    """The word before a value, and the two words before it."""
    before = text[max(0, start - _AROUND):start].lower().split()[-2:]
    return [" ".join(before[i:]) for i in range(len(before))]


def text_entities(text: str) -> tuple[list[tuple[str, int, int]], list[dict]]:
    """Base entities, and all values with their patterns; kind is null where unknown."""
    base = base_entities(text)
    values = [{"kind": k, "start": s, "end": e, "value": text[s:e].lower(), "possible": [k],
               "patterns": _patterns(text, s)} for k, s, e in base]
    taken, at = sorted((s, e) for _, s, e in base), 0
    for m in sorted([*_ADDRESS.finditer(text), *_NUMBER.finditer(text)], key=re.Match.start):
        token = m.group()
        start = m.start() + len(token) - len(token.lstrip(_EDGE.replace("(", "")))
        end = m.start() + len(token.rstrip(_EDGE))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and not (at < len(taken) and taken[at][0] < end):
            possible = _possible(text[start:end])
            if possible:
                values.append({"kind": None, "start": start, "end": end, "value": text[start:end].lower(),
                               "possible": possible, "patterns": _patterns(text, start)})
    return base, values


_VALUES = ("array<struct<kind:string,start:long,end:long,value:string,possible:array<string>,patterns:array<string>>>")


def _joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scanned(docs: DataFrame) -> DataFrame:
    value_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                               ("possible", pa.list_(pa.string())), ("patterns", pa.list_(pa.string()))]))

    def run(batches):
        for batch in batches:
            found = [text_entities(text or "") for text in batch.column(2).to_pylist()]
            counts = [pa.array([sum(k == name for k, _, _ in base) for base, _ in found], pa.int64()) for name in KINDS]
            joined = [_joined(base) for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *counts,
                 pa.array([hashlib.sha256(s.encode()).hexdigest() for s in joined], pa.string()),
                 pa.array([values for _, values in found], value_type)],
                ["doc", "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "found"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.mapInArrow(run, f"doc long, doc_id long, {counts}, base_sha256 string, found {_VALUES}")


def trusted_values(values: DataFrame, rounds: int = ROUNDS, min_values: int = MIN_VALUES,
                   min_trust: float = MIN_TRUST) -> DataFrame:
    """Score the graph of patterns and values; return (value, kind) that no format has but trusted patterns do.

    ``values`` has kind (null where unknown), value, possible and patterns.
    """
    edges = stored(values.select("kind", "value", "possible", F.explode("patterns").alias("pattern")).distinct(), "graph")
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= min_values)
    seeds = edges.where("kind IS NOT NULL").select("value", "kind").distinct().withColumn("trust", F.lit(1.0))
    links, trusted = edges.select("value", "pattern").distinct(), seeds
    open_edges = edges.where("kind IS NULL").select("value", "pattern", F.explode("possible").alias("kind")).join(
        sizes, "pattern").join(seeds, "value", "left_anti")
    for _ in range(rounds):
        sums = links.join(trusted, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("sum"))
        found = open_edges.join(sums, ["pattern", "kind"], "left").groupBy("value", "kind").agg(
            F.avg(F.coalesce(F.col("sum") / F.col("n"), F.lit(0.0))).alias("trust"))
        trusted = stored(seeds.union(found.where("trust >= 0.5")), "trusted")
    best = trusted.join(seeds, "value", "left_anti").where(F.col("trust") >= min_trust)
    return best.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS,
                  min_values: int = MIN_VALUES, min_trust: float = MIN_TRUST) -> DataFrame:
    """Return doc_id, a count per kind of base entities, their digest, and all spans of every row.

    ``spans`` is a list of kind, start, end (code points) and whether the span is
    added to the base.  Null and empty texts have none; repeated rows stay.
    """
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    scanned = stored(_scanned(keyed), "entities")
    values = scanned.select("doc", F.explode("found").alias("v")).select("doc", "v.*")
    trusted = trusted_values(values, rounds, min_values, min_trust).withColumnRenamed("kind", "new_kind")
    added = values.where("kind IS NULL").join(trusted, "value").groupBy("doc").agg(
        F.collect_set(F.struct(F.col("new_kind").alias("kind"), "start", "end", F.lit(True).alias("added"))).alias("more"))
    base = F.transform(F.filter("found", lambda v: v["kind"].isNotNull()),
                       lambda v: F.struct(v["kind"], v["start"], v["end"], F.lit(False).alias("added")))
    return scanned.withColumn("base", base).join(added, "doc", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents, with spans as text: kind:start:end, by kind and start."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform("spans", lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"))))
    text = F.transform(ranked, lambda s: F.concat_ws(":", F.element_at(order, s["place"].cast("int")), s["start"], s["end"]))
    return found.withColumn("spans", F.array_join(text, ","))
