"""URL allow and block lists, matched all at once by a bit-parallel wildcard automaton.

A rule is a host, which stands for its subdomains too, and a path prefix that may hold the
wildcards ``*`` (any run of characters) and ``?`` (one character). All rules are laid side by
side in machine words, one bit for each of their characters. Reading a character of a URL is
then a shift and a mask, however many rules there are, and a column of URLs is read side by
side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed_host(name: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, so that a domain is a prefix of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


class Automaton:
    """Shift-And masks of several rules.

    Each rule has a start bit and one bit for each character. ``steps[c]`` has the bits that
    character c may move into, ``stays[c]`` those that may be kept on c, which is how a
    wildcard run is read. A rule's last bit stays on every character: rules match prefixes.
    """

    def __init__(self, rules: Sequence[Rule]):
        steps, stays, starts, self.last = [], [], [], []
        anything = np.ones(256, dtype=bool)
        within_host = anything.copy()
        within_host[ord("/")] = False
        for rule in rules:
            starts.append(len(steps))
            steps.append(~anything)
            stays.append(~anything)
            for c in ".".join(reversed(rule.host.split("."))).encode() + b".":
                steps.append(np.arange(256) == c)
                stays.append(~anything)
            stays[-1] = within_host  # further labels of a subdomain
            for c in rule.path.encode():
                if c == ord("*"):
                    stays[-1] = anything
                else:
                    # One character of UTF-8: its first byte, then any continuation bytes.
                    first = np.arange(256) & 0xC0 != 0x80
                    steps.append(first if c == ord("?") else np.arange(256) == c)
                    stays.append(~first if c == ord("?") else ~anything)
            stays[-1] = anything
            self.last.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        self.steps, self.stays = (self._packed(np.array(x, dtype=bool).reshape(-1, 256).T) for x in (steps, stays))
        bits = np.zeros((2, 64 * self.words), dtype=bool)
        bits[0, starts] = bits[1, self.last] = True
        self.start, self.final = self._packed(bits)

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(bits), 64 * self.words), dtype=bool)
        wide[:, :bits.shape[1]] = bits
        return np.packbits(wide, axis=1, bitorder="little").view("<u8")

    def matches(self, lines: Sequence[bytes]) -> np.ndarray:
        """[line, rule]: whether the rule matches the line, a reversed host and a path."""
        lengths = np.array([len(x) for x in lines], dtype=np.int64)
        data = np.frombuffer(b"".join(lines), dtype=np.uint8)
        offsets = np.cumsum(lengths) - lengths
        final = np.zeros((len(lines), self.words), dtype=np.uint64)
        rows, active, at = np.arange(len(lines)), np.tile(self.start, (len(lines), 1)), 0
        while len(rows):
            # Bits that only wait for the end of the line can't change any more.
            done = (lengths[rows] == at) | ~(active & ~self.final).any(axis=1)
            final[rows[done]] = active[done]
            rows, active = rows[~done], active[~done]
            c = data[offsets[rows] + at]
            moved = active << np.uint64(1)
            moved[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active = (moved & self.steps[c]) | (active & self.stays[c])
            at += 1
        bits = np.unpackbits(final.view(np.uint8).reshape(len(lines), 8 * self.words), axis=1, bitorder="little")
        return bits[:, self.last].astype(bool)


def judged(url: Column, rules: Sequence[Rule], default: str = ALLOW) -> Column:
    """Struct (host, path, rule, verdict) of each URL.

    The longest matching rule decides, the first listed of equally long ones; without a match
    rule is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path and matches nothing.
    """
    if not rules:
        return F.struct(host(url).alias("host"), path(url).alias("path"), F.lit(None).cast("string").alias("rule"),
                        F.lit(default).alias("verdict"))
    order = sorted(range(len(rules)), key=lambda i: -len(str(rules[i])))
    automaton = Automaton([rules[i] for i in order])

    @F.arrow_udf("int")
    def longest(lines: pa.Array) -> pa.Array:
        hits = automaton.matches([x.as_py().encode("utf-8", "replace") for x in lines])
        return pa.array(hits.argmax(axis=1).astype(np.int32), mask=~hits.any(axis=1))

    found = longest(F.concat(_reversed_host(host(url)), path(url)))
    names = F.array(*(F.lit(str(rules[i])) for i in order))
    verdicts = F.array(*(F.lit(rules[i].verdict) for i in order))
    return F.struct(host(url).alias("host"), path(url).alias("path"), F.get(names, found).alias("rule"),
                    F.coalesce(F.get(verdicts, found), F.lit(default)).alias("verdict"))
