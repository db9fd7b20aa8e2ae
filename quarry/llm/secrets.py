"""Secrets in documents: fixed patterns, and credential formats learned from examples.

For every labelled format the examples form a prefix tree that counts how often each character
follows each prefix. States whose next characters are distributed alike, by Hoeffding's bound,
are merged until a small probabilistic automaton is left: it knows the fixed parts of a format
by heart and the alphabet of its random parts. Every candidate string of a text is then scored
by all automata, as the likelihood of its characters against that of ordinary text, and is a
finding of the best format if that is large enough.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.shared import by_slices

# Fixed patterns in order of rank, each with the least length of the group that counts.
PATTERNS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Public credential formats as fixed start, alphabet and length of the random part.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
FORMATS = {
    "github": ("ghp_", UPPER + LOWER + DIGITS, 36),
    "gitlab": ("glpat-", UPPER + LOWER + DIGITS + "_-", 20),
    "google": ("AIza", UPPER + LOWER + DIGITS + "_-", 35),
    "huggingface": ("hf_", UPPER + LOWER + DIGITS, 34),
    "npm": ("npm_", UPPER + LOWER + DIGITS, 36),
    "sendgrid": ("SG.", UPPER + LOWER + DIGITS + "_-.", 66),
    "slack": ("xoxb-", DIGITS + LOWER + UPPER + "-", 48),
    "stripe": ("sk_live_", UPPER + LOWER + DIGITS, 24),
}
EXAMPLES = 150
# Strings that could be a credential: long, of the formats' characters.
LEAST_LENGTH = 16
CANDIDATE = rf"[A-Za-z0-9_.\-]{{{LEAST_LENGTH},}}"
SMOOTHING = 1e-4
# Confidence of the merge test, and the log-likelihood ratio per character that a finding needs.
ALPHA = 0.05
LEAST_RATIO = 0.1
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
Automaton = list[dict[str, tuple[float, int]]]


def example_credentials(seed: int = 11) -> dict[str, list[str]]:
    """Labelled credentials made up at random in each public format; none is real."""
    rng = random.Random(seed)
    return {
        label: [start + "".join(rng.choice(alphabet) for _ in range(length)) for _ in range(EXAMPLES)]
        for label, (start, alphabet, length) in FORMATS.items()
    }


def infer_automaton(examples: Iterable[str], alpha: float = ALPHA) -> Automaton:
    """A probabilistic automaton for ``examples``: per state, the chance and target of each character; "" ends.

    States of the prefix tree are visited from the root. Each one is merged, with all that
    follows it, into the latest kept state whose continuations are compatible, or is kept.
    """
    children: list[dict[str, int]] = [{}]
    counts: list[dict[str, int]] = [{}]
    for text in examples:
        state = 0
        for character in text:
            counts[state][character] = counts[state].get(character, 0) + 1
            if character not in children[state]:
                children[state][character] = len(children)
                children.append({})
                counts.append({})
            state = children[state][character]
        counts[state][""] = counts[state].get("", 0) + 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        """Whether both states continue alike, and so do the states behind them while they have evidence."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = sum(counts[a].values()), sum(counts[b].values())
            room = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if room < 1:
                if any(abs(counts[a].get(c, 0) / n - counts[b].get(c, 0) / m) > room for c in counts[a].keys() | counts[b].keys()):
                    return False
                stack += [(children[a][c], children[b][c]) for c in children[a].keys() & children[b].keys() if children[a][c] != children[b][c]]
        return True

    def fold(into: int, state: int) -> None:
        """Adds the tree below ``state`` to the automaton at ``into``."""
        stack = [(into, state)]
        while stack:
            into, state = stack.pop()
            for c, n in counts[state].items():
                counts[into][c] = counts[into].get(c, 0) + n
            for c, target in children[state].items():
                if c in children[into]:
                    stack.append((children[into][c], target))
                else:
                    children[into][c] = target

    kept = [0]
    while True:
        edge = next(((s, c, t) for s in reversed(kept) for c, t in children[s].items() if t not in kept), None)
        if edge is None:
            break
        state, character, target = edge
        home = next((k for k in reversed(kept) if alike(k, target)), None)
        if home is None:
            kept.append(target)
        else:
            children[state][character] = home
            fold(home, target)
    number = {state: i for i, state in enumerate(kept)}
    total = {state: sum(counts[state].values()) for state in kept}
    return [{c: (n / total[s], number.get(children[s].get(c, 0), 0)) for c, n in counts[s].items()} for s in kept]


def log_likelihood(automaton: Automaton, text: str) -> float:
    """Log-likelihood of ``text`` per character; a character that can't follow costs a fixed amount and keeps the state."""
    state, total = 0, 0.0
    for character in text:
        chance, target = automaton[state].get(character, (SMOOTHING, state))
        total += math.log(chance)
        state = target
    return total / max(1, len(text))


def learned_formats() -> dict[str, Automaton]:
    return {label: infer_automaton(examples) for label, examples in example_credentials().items()}


def opening(automaton: Automaton) -> str:
    """The characters with which every example of a format began, as far as there is no choice."""
    state, text = 0, ""
    while len(automaton[state]) == 1 and len(text) < len(automaton):
        ((character, (_, state)),) = automaton[state].items()
        text += character
    return text


def candidates(text: str, openings: str) -> Iterator[tuple[int, str]]:
    """Place and characters of each string that could be a credential.

    A name in front of one, as in ``token_ghp_...``, is a string of its own: runs are cut where
    one of the ``openings``, a pattern, follows a separator.
    """
    for match in re.finditer(CANDIDATE, text):
        starts = [0, *(cut.end() for cut in re.finditer(rf"[_.\-](?={openings})", match[0]))] if openings else [0]
        for start, end in zip(starts, [*(x - 1 for x in starts[1:]), len(match[0])], strict=True):
            word = match[0][start:end].rstrip(".")
            if len(word) >= LEAST_LENGTH:
                yield match.start() + start, word


def find_secrets(text: str, formats: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """Kind, start and end of each finding in ``text``, by start and then by rank of the kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), rank, kind, match.end()))
    openings = "|".join(re.escape(x) for x in map(opening, formats.values()) if x)
    for start, word in candidates(text, openings):
        # Ordinary text: any of the candidates' characters is as likely as the next.
        score, kind = max((log_likelihood(automaton, word), label) for label, automaton in formats.items())
        if score + math.log(len(UPPER + LOWER + DIGITS) + 3) >= LEAST_RATIO:
            found.append((start, len(PATTERNS), kind, start + len(word)))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def secrets(text: Column | str, formats: dict[str, Automaton]) -> Column:
    """All findings in whole texts: ``array<struct<kind, start, end>>`` in code points, end exclusive.

    Fixed patterns are found as they stand, leftmost first and without overlap within a kind.
    Learned formats add their own findings. Null and empty texts have none.
    """
    # A quick look tells which texts can have a finding at all.
    near = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|[0-9a-f]{16}|[A-Za-z0-9_.\-]{16}"

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def spans(part: pa.Array) -> pa.Array:
            whole = pc.if_else(pc.match_substring_regex(part, near), part, "").to_pylist()
            names = ("kind", "start", "end")
            return pa.array([[dict(zip(names, x, strict=True)) for x in find_secrets(text, formats)] if text else [] for text in whole], kind)

        return by_slices(texts, spans, kind)

    return find(text)
