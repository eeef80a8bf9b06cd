"""Finds the rules whose patterns can match an event, by a text that every match of a pattern must hold."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter texts occur in too many events to tell them apart.
LEAST_CHARS = 3
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Escapes of one letter that stand for a kind of character or a place; others take more letters with them.
SHORT_ESCAPES = frozenset("dDsSwWhHvVbBAGzZRXtnrfae")


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(LOWER)


def required_text(pattern: str) -> str | None:
    """The longest text, with A-Z in lower case, that every match of a Java regex surely holds; none if that is hard to tell.

    Only plain characters outside groups count. Alternatives outside groups, flags other
    than a leading ``(?i)``, quoting and escapes of several characters give none.
    """
    pattern = pattern.removeprefix("(?i)")
    if re.search(r"\(\?[a-zA-Z-]", pattern):
        return None
    runs, depth, i = [""], 0, 0
    while i < len(pattern):
        c = pattern[i]
        i += 1
        if c == "[":
            inner = 1
            while inner and i < len(pattern):
                if pattern[i] == "]" and pattern[i - 1] in "[^" and pattern[i - 2:i] != "\\[":
                    return None
                inner += {"[": 1, "]": -1}.get(pattern[i], 0)
                i += 2 if pattern[i] == "\\" else 1
            runs.append("")
        elif c == "\\":
            c = pattern[i:i + 1]
            i += 1
            if c.isalnum() and c not in SHORT_ESCAPES:
                return None
            runs.append("") if c.isalnum() or depth else runs.append(runs.pop() + c)
        elif c == "|" and not depth:
            return None
        elif c in "*?{":
            runs[-1] = runs[-1][:-1]
            runs.append("")
            if c == "{":
                i = pattern.find("}", i) + 1 or len(pattern)
        elif c in "+.^$()|":
            depth += {"(": 1, ")": -1}.get(c, 0)
            runs.append("")
        elif not depth:
            runs[-1] += c
    longest = lower_ascii(max(runs, key=len))
    return longest if len(longest) >= LEAST_CHARS else None


def with_required_text(rules: DataFrame) -> DataFrame:
    """``rules(field, pattern, negate, ...)`` with ``needed``: the field and text without which a rule cannot match.

    A rule that matches where its pattern does not needs nothing.
    """

    @F.arrow_udf("string")
    def required(patterns: pa.Array) -> pa.Array:
        return pa.array([None if p is None else required_text(p) for p in patterns.to_pylist()], pa.string())

    return rules.withColumn("needed", F.when(~F.col("negate"), F.concat("field", F.lit("="), required("pattern"))))


def needs_met(needs: list[str], data: str = "event_data") -> Column:
    """Which of ``needs``, each a field and a text it has to hold, the record ``data`` meets; each once.

    One pass over a value finds all texts in it, however many there are.
    """

    @F.arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_field: dict[str, ahocorasick.Automaton] = {}
        for need in needs:
            field, _, text = need.partition("=")
            by_field.setdefault(field, ahocorasick.Automaton()).add_word(text, need)
        for automaton in by_field.values():
            automaton.make_automaton()
        for batch in batches:
            found: list[set[str]] = [set() for _ in range(len(batch))]
            for field, automaton in by_field.items():
                for met, value in zip(found, batch.field(field)):
                    if text := value.as_py():
                        met.update(need for _, need in automaton.iter(lower_ascii(text)))
            yield pa.array([sorted(met) for met in found], pa.list_(pa.string()))

    return find(data)
