"""Roles and turns from plain transcripts, rendered in one canonical form.

Transcripts mark speakers in many ways ("User:", "Human -", "### Assistant"),
drop markers here and there, and contain lines that merely look like one.  A
hidden Markov model reads them line by line: its states say who speaks and
whether the line opens a turn, its observations are the line's marker, if any,
and the line's shape.  Viterbi's algorithm finds the most likely states of the
whole transcript, so an unmarked turn is recovered from its surroundings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"(\p{L}[\p{L}\p{N} _]{0,23}?)"
# A short name closed by punctuation, or alone on a line that starts like a heading.
MARKER = regex.compile(rf"\s*[#*<\[|]*\s*{NAME}(?:\s*[:>|*\]]+|\s+-)+(?:\s+|$)|\s*#+\s*{NAME}\s*$")
NO_MARKER = ""
RARE_MARKER = "?"
MIN_MARKER = 5  # times a marker must occur in training to count as one of its own
SMOOTHING = 0.5

Turn = tuple[str, str]


def marker_of(line: str) -> tuple[str, int]:
    """The line's possible speaker marker in lower case, and where the text after it starts."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).lower(), found.end()) if found else (NO_MARKER, 0)


def shape_of(line: str, before: str | None) -> str:
    """What else a line tells: whether it is blank, follows a blank one, asks, and is long."""
    if not line.strip():
        return "blank"
    opens = "first" if before is None else "after blank" if not before.strip() else "after text"
    return f"{opens}, {'asks' if line.rstrip().endswith('?') else 'tells'}, {min(len(line) // 100, 3)}"


def _observe(lines: list[str]) -> list[tuple[str, str]]:
    return [(marker_of(line)[0], shape_of(line, lines[i - 1] if i else None)) for i, line in enumerate(lines)]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of state changes and observations; a state is a role, with "+" where it opens a turn."""
    for batch in batches:
        counts = Counter()
        for turns in batch["turns"]:
            lines, states = [], []
            for turn in turns:
                own = (turn["text"] or "").split("\n")
                lines += own
                states += [f"{turn['role']}+"] + [turn["role"]] * (len(own) - 1)
            counts.update(("next", a, b) for a, b in zip(["", *states], states))
            for state, (marker, shape) in zip(states, _observe(lines)):
                counts[("marker", state, marker)] += 1
                counts[("shape", state, shape)] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["kind", "state", "value", "n"])


@dataclass(frozen=True)
class TranscriptModel:
    states: list[str]
    start: np.ndarray  # log probability by state
    change: np.ndarray  # log probability [from, to]
    marker: dict[str, np.ndarray]  # log probability by state
    shape: dict[str, np.ndarray]

    def parse(self, text: str | None) -> list[Turn]:
        """The transcript's turns as (role, text without marker).  Text before any
        turn opens belongs to the first role found; a blank transcript has no turn."""
        return self.parse_part(text)[1]

    def parse_part(self, text: str | None, before: str | None = None, after: str | None = None) -> tuple[bool, list[Turn]]:
        """Like ``parse`` for a part of a long transcript, read together with some text
        ``before`` and ``after`` it.  Also tells whether the part's first turn goes on
        from the part before."""
        if text is None or not text.strip() or not self.states:
            return False, []
        earlier, own, later = ([] if t is None else t.split("\n") for t in (before, text, after))
        first, lines = len(earlier), earlier + own + later
        states = [self.states[s] for s in self._best_path(lines)]
        goes_on = first > 0 and states[first] == states[first - 1].removesuffix("+")
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(own, states[first:]):
            role = state.removesuffix("+")
            if not turns and goes_on:
                turns.append((role, [line]))
            elif state.endswith("+") or not turns or turns[-1][0] != role:
                marker, end = marker_of(line)
                turns.append((role, [line[end:] if marker in self.marker and marker != RARE_MARKER else line]))
            else:
                turns[-1][1].append(line)
        return goes_on, [(role, "\n".join(part).strip()) for role, part in turns]

    def _best_path(self, lines: list[str]) -> list[int]:
        unseen = np.zeros(len(self.states))
        seen = [
            self.marker.get(marker, self.marker[RARE_MARKER]) + self.shape.get(shape, unseen)
            for marker, shape in _observe(lines)
        ]
        score, came = self.start + seen[0], []
        for observed in seen[1:]:
            paths = score[:, None] + self.change
            came.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + observed
        path = [int(score.argmax())]
        for step in reversed(came):
            path.append(int(step[path[-1]]))
        return path[::-1]


def train(labelled: DataFrame, transcripts: int = 2000) -> TranscriptModel:
    """Learns from ``labelled``: ``turns`` (array of role, text), each text as it
    stands in the transcript, marker included; rows with null turns or roles are ignored.

    About ``transcripts`` whole transcripts are used, picked by a hash of their
    turns.  Without any the model finds no turns.
    """
    whole = labelled.filter("turns IS NOT NULL AND NOT exists(turns, t -> t.role IS NULL)").select("turns")
    share = min(1.0, transcripts / max(1, whole.count()))
    counts = (
        whole.filter(F.pmod(F.xxhash64("turns"), F.lit(1 << 20)) < share * (1 << 20))
        .mapInPandas(_count, "kind string, state string, value string, n long")
        .groupBy("kind", "state", "value")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return build_model(counts)


def build_model(counts: pd.DataFrame) -> TranscriptModel:
    by_kind = {kind: rows for kind, rows in counts.groupby("kind")}
    if not by_kind:
        return TranscriptModel([], np.zeros(0), np.zeros((0, 0)), {}, {})
    markers = by_kind["marker"]
    common = markers.groupby("value")["n"].transform("sum") >= MIN_MARKER
    markers = markers.assign(value=markers["value"].where(common | (markers["value"] == NO_MARKER), RARE_MARKER))
    states = sorted(set(markers["state"]))

    def logs(rows: pd.DataFrame, values: list[str]) -> pd.DataFrame:
        """Smoothed log probabilities, a row per state."""
        table = rows.pivot_table(index="state", columns="value", values="n", aggfunc="sum", fill_value=0)
        table = table.reindex(index=["", *states], columns=values, fill_value=0) + SMOOTHING
        return np.log(table.div(table.sum(axis=1), axis=0))

    change = logs(by_kind["next"], states)
    marker = logs(markers, sorted({*markers["value"], NO_MARKER, RARE_MARKER})).loc[states]
    shape = logs(by_kind["shape"], sorted(set(by_kind["shape"]["value"]))).loc[states]
    return TranscriptModel(
        states,
        change.loc[""].to_numpy(),
        change.loc[states].to_numpy(),
        {name: marker[name].to_numpy() for name in marker},
        {name: shape[name].to_numpy() for name in shape},
    )


def render(turns: list[Turn], goes_on: bool = False) -> str:
    """The canonical form: each turn under a line that names its role, but for a
    first turn that ``goes_on`` from the part before."""
    return "".join(f"{text}\n" if goes_on and i == 0 else f"<|{role}|>\n{text}\n" for i, (role, text) in enumerate(turns))


def parse_transcript(text: Column, model: TranscriptModel, df: DataFrame, before: Column | None = None, after: Column | None = None) -> Column:
    """A struct (roles, chat) for each transcript of ``df``: the role of each turn
    in order, and the canonical rendering.  A null or blank transcript has no
    turns and an empty rendering.

    A transcript too long for one row may come in parts, each with the text around
    it in ``before`` and ``after`` (null: none).  The parts' roles and renderings,
    put together in order, are those of the transcript: a turn counts where it starts."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    none = F.lit(None).cast("string")

    @F.pandas_udf("roles array<string>, chat string")
    def parse(texts: pd.Series, befores: pd.Series, afters: pd.Series) -> pd.DataFrame:
        parsed = [shared.value.parse_part(*part) for part in zip(texts, befores, afters)]
        roles = [[role for role, _ in turns[goes_on:]] for goes_on, turns in parsed]
        return pd.DataFrame({"roles": roles, "chat": [render(turns, goes_on) for goes_on, turns in parsed]})

    return parse(text, none if before is None else before, none if after is None else after)
