"""Secret scan: one deterministic automaton finds where any of the rules can match.

The rules' regular expressions become one automaton over bytes (positions, subset construction,
minimisation). Each text is read once by it; only the short stretches in which it accepts are then
matched by the rules one by one, which gives the exact spans.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.storage import read_table
from mercato.llm.words import text_chunks
from mercato.session import ship_code


class Rule(NamedTuple):
    """``head`` followed by a run of ``value`` characters; runs shorter than ``least`` don't count."""

    kind: str
    head: str
    value: str
    least: int
    ignore_case: bool = False

    def enough(self) -> int:
        """Value characters after which a place is worth an exact match; a head tells more than they do."""
        return min(self.least, 4) if self.head else self.least

    def spans(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.head}({self.value}+)".encode(), re.IGNORECASE if self.ignore_case else 0)


#: Kinds that are counted one by one.
BASE_RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
#: Tokens of code hosting and chat services, and keys of web services.
RULES = (*BASE_RULES, Rule("hosting", "gh[pousr]_", "[A-Za-z0-9]", 36), Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 20),
         Rule("service", "AIza", "[A-Za-z0-9_-]", 35))


class _Positions:
    """The positions of a regular expression's characters, and which may follow which."""

    def __init__(self) -> None:
        self.bytes: list[frozenset[int]] = []
        self.follow: dict[int, set[int]] = defaultdict(set)

    def sequence(self, nodes, ignore_case: bool) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        for kind, value in nodes:
            e, f, l = self.node(kind, value, ignore_case)
            for p in last:
                self.follow[p] |= f
            first, last, empty = first | f if empty else first, last | l if e else l, empty and e
        return empty, first, last

    def node(self, kind, value, ignore_case: bool) -> tuple[bool, set[int], set[int]]:
        if kind is op.SUBPATTERN:
            return self.sequence(value[-1], ignore_case)
        if kind is op.BRANCH:
            parts = [self.sequence(part, ignore_case) for part in value[1]]
            return any(e for e, _, _ in parts), set().union(*(f for _, f, _ in parts)), set().union(*(l for _, _, l in parts))
        if kind is op.MAX_REPEAT:
            least, most, part = value
            copies = [(op.SUBPATTERN, (None, 0, 0, part))] * (least or 1)
            empty, first, last = self.sequence(copies, ignore_case)
            if most is op.MAXREPEAT:
                for p in last:
                    self.follow[p] |= first if least <= 1 else set()
            elif most > max(least, 1):
                raise ValueError("a bounded repeat must be optional or of fixed length")
            return empty or not least, first, last
        found = {value} if kind is op.LITERAL else {b for k, v in value for b in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
        if ignore_case:
            found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper()) if b < 128}
        self.bytes.append(frozenset(found))
        return False, {len(self.bytes) - 1}, {len(self.bytes) - 1}


class Automaton:
    """Transition arrays that accept as soon as any rule's head and ``enough()`` value characters were read.

    ``classes`` maps bytes to columns of ``table``; state 0 is the start and state 1 accepts for good.
    ``neutral`` marks bytes that lead from every other state to the start: texts can be cut there.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        positions, starts, accepts = _Positions(), 0, 0
        for rule in rules:
            _, first, last = positions.sequence(_parser.parse(f"{rule.head}{rule.value}{{{rule.enough()}}}"), rule.ignore_case)
            starts |= sum(1 << p for p in first)
            accepts |= sum(1 << p for p in last)
        reads = [sum(1 << p for p, found in enumerate(positions.bytes) if b in found) for b in range(256)]
        columns = {mask: k for k, mask in enumerate(dict.fromkeys(reads))}
        self.classes = np.array([columns[mask] for mask in reads], np.uint8)
        follow = [sum(1 << q for q in positions.follow[p]) for p in range(len(positions.bytes))]
        states, rows, accepting = {0: 0, -1: 1}, [], -1
        queue = [0, accepting]
        for state in queue:
            if state == accepting:
                rows.append([1] * len(columns))
                continue
            after, rest = starts, state
            while rest:
                low = rest & -rest
                after |= follow[low.bit_length() - 1]
                rest ^= low
            row = []
            for mask in columns:
                to = accepting if after & mask & accepts else after & mask
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row.append(states[to])
            rows.append(row)
        table = np.array(rows, np.int32)
        block = (np.arange(len(table)) == 1).astype(np.int64)
        while True:  # split blocks of states until all states of a block agree on the next blocks
            _, first, new = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
            if len(first) == block.max() + 1:
                break
            rank = np.empty(len(first), np.int64)
            rank[np.argsort(first)] = np.arange(len(first))  # by first state, so the start stays 0 and acceptance 1
            block = rank[new.ravel()]
        kept = np.unique(block, return_index=True)[1]
        self.table = block[table[kept]].astype(np.int32)
        others = np.arange(len(self.table)) != 1
        self.neutral = (self.table[others] == 0).all(axis=0)[self.classes]

    def accepted(self, data: np.ndarray, offsets: np.ndarray, stretch: int = 256) -> list[tuple[int, int]]:
        """Stretches of ``data`` in which a rule matches; they begin and end at texts' ends or neutral bytes.

        All stretches are read side by side, a byte of each per step.
        """
        if not len(data):
            return []
        neutral = np.flatnonzero(self.neutral[data])
        grid = np.searchsorted(neutral, np.arange(stretch, len(data), stretch))
        cuts = np.unique(np.concatenate([offsets, neutral[grid[grid < len(neutral)]], [0, len(data)]]))
        starts, lengths = cuts[:-1], np.diff(cuts)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        columns, width, table = self.classes[data], self.table.shape[1], self.table.ravel() * self.table.shape[1]
        state = np.zeros(len(starts), np.int32)
        for step, reading in enumerate(len(lengths) - np.searchsorted(lengths[::-1], np.arange(int(lengths[0])), side="right")):
            state[:reading] = table[state[:reading] + columns[starts[:reading] + step]]
        found = np.flatnonzero(state == width)
        return sorted(zip(starts[found].tolist(), (starts[found] + lengths[found]).tolist()))


def _scan(column: pa.Array, automaton: Automaton, rules: tuple[Rule, ...]) -> Iterator[list[tuple[int, int, int, int, int]]]:
    """Per text its secrets: start and end in characters, number of the rule, start and end in bytes."""
    patterns = [rule.spans() for rule in rules]
    for _, count, data, offsets in text_chunks(column):
        spans: list[list] = [[] for _ in range(count)]
        for begin, end in automaton.accepted(data, offsets):
            piece, text = data[begin:end].tobytes(), int(np.searchsorted(offsets, begin, side="right")) - 1
            for k, (rule, pattern) in enumerate(zip(rules, patterns)):
                spans[text] += [(begin + m.start(), begin + m.end(), k) for m in pattern.finditer(piece) if m.end(1) - m.start(1) >= rule.least]
        for text, own in enumerate(spans):
            if own:
                first = offsets[text]
                before = np.concatenate([[0], np.cumsum((data[first:offsets[text + 1]] & 0xC0) != 0x80)])
                own = [(int(before[a - first]), int(before[b - first]), k, int(a - first), int(b - first)) for a, b, k in own]
            yield sorted(own, key=lambda x: (x[0], x[2]))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in whole ``documents`` (doc_id, text), one row per document; a null text has none.

    Returns ``doc_id``, how many of each kind of ``BASE_RULES`` there are, ``base_sha256`` (of those
    kinds' spans) and ``spans`` (all spans). Spans are written ``kind:start:end`` in characters with
    the end excluded, ordered by start and then rule, and joined by commas.
    """
    ship_code(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(Automaton(rules))
    base = [rule.kind for rule in BASE_RULES]
    names = ["doc_id", *(f"n_{kind}" for kind in base), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, every = [[] for _ in base], [], []
            for spans in _scan(batch["text"], shared.value, rules):
                kinds = [rules[k].kind for _, _, k, _, _ in spans]
                written = [f"{kind}:{a}:{b}" for kind, (a, b, *_) in zip(kinds, spans)]
                for kind, column in zip(base, counts):
                    column.append(kinds.count(kind))
                digests.append(hashlib.sha256(",".join(x for x, kind in zip(written, kinds) if kind in base).encode()).hexdigest())
                every.append(",".join(written))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, pa.int64()) for x in counts),
                                              pa.array(digests, pa.string()), pa.array(every, pa.string())], names)

    counted = ", ".join(f"n_{kind} long" for kind in base)
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id long, {counted}, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; other columns stay as they are."""
    ship_code(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(Automaton(rules))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = batch.column(column).to_pylist()
            for k, spans in enumerate(_scan(batch.column(column), shared.value, rules)):
                if spans:
                    parts, at = [], 0
                    for start, end, *_ in spans:
                        if start >= at:
                            parts += [texts[k][at:start], mark]
                        at = max(at, end)
                    texts[k] = "".join([*parts, texts[k][at:]])
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return documents.mapInArrow(redact, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return find_secrets(read_table(spark, folder, "documents"))
