"""Personal data in texts: exact patterns, and a character-level tagger for what they miss.

The tagger is a bidirectional LSTM over characters whose scores feed a conditional random field. It is
trained in numpy from labelled spans: what the patterns find, and made-up data in forms that they do not
know, such as national phone numbers and spelled-out e-mail addresses, put into the texts. A long text is read in overlapping windows; where windows overlap,
their scores are averaged, and one best path is decoded over each whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.sampling import hash_sample

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STEP, HIDDEN = 64, 32, 16
Span = tuple[str, int, int]

_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is taken whole, so a start inside one could match nothing that its beginning does not.
_ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_marks = re.compile(r"[0-9@]")
# Signs and words of an address that is written out, such as "jane (at) example dot com".
_spelled = re.compile(r"(?<![A-Za-z])(?:at|dot|AT|DOT)(?![A-Za-z])")
# What every tagged span holds.
_hints = re.compile(r"[0-9@]|(?<![A-Za-z])(?:dot|DOT)(?![A-Za-z])|[\[({] ?(?:at|AT) ?[\])}]|(?<= )(?:at|AT)(?= [A-Za-z0-9-]+\.[A-Za-z])")
# Runs of digits and written-out addresses that may be personal data though no pattern takes them.
_doubtful = re.compile(r"(?:[0-9][ ().\[\]/_-]{0,3}){9}|(?<![A-Za-z])(?:dot|DOT)(?![A-Za-z])|[\[({ ](?:at|AT|@)[\])} ] ?[A-Za-z0-9-]+ ?\.")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, card numbers (14 to 19 digits with a valid check digit) and
    international phone numbers (10 to 15 digits), by start and then kind; ends are exclusive."""
    if not _marks.search(text):
        return []
    found, free = [], 0
    for match in _domain.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _local:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            free = match.end()
    for match in _ip.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _card.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _phone.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SIGNS = " \n@.+-()_%:/=\"',"
CLASSES = len(SIGNS) + 5  # the signs, digits, capitals, letters, written-out signs, others
TAGS = 1 + 2 * len(KINDS)


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.full(129, CLASSES - 1, np.int64)
    table[48:58], table[65:91], table[97:123] = len(SIGNS), len(SIGNS) + 1, len(SIGNS) + 2
    for k, sign in enumerate(SIGNS):
        table[ord(sign)] = k
    classes = table[np.minimum(codes, 128)]
    for match in _spelled.finditer(text):
        classes[match.start():match.end()] = len(SIGNS) + 3
    return classes


def _tags(spans: list[Span], size: int) -> np.ndarray:
    """0 outside, then for each kind one tag for a span's first character and one for the others."""
    tags = np.zeros(size, np.int64)
    for kind, start, end in spans:
        if not tags[start:end].any():
            tags[start:end] = 2 + 2 * KINDS.index(kind)
            tags[start] -= 1
    return tags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Bidirectional LSTM with a linear-chain conditional random field."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.p = {f"{name}{side}": random.normal(0, 0.2, shape) for side in "fb" for name, shape in
                  (("input", (CLASSES + 1, 4 * HIDDEN)), ("again", (HIDDEN, 4 * HIDDEN)))}
        self.p |= {"out": random.normal(0, 0.2, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "move": np.zeros((TAGS, TAGS))}

    def _run(self, signs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states for rows of character classes (padding is the last class), and what learning needs."""
        state, cell, kept = np.zeros((len(signs), HIDDEN)), np.zeros((len(signs), HIDDEN)), []
        out = np.zeros((*signs.shape, HIDDEN))
        for t in range(signs.shape[1]) if side == "f" else reversed(range(signs.shape[1])):
            gates = self.p["input" + side][signs[:, t]] + state @ self.p["again" + side]
            i, f, o = _sigmoid(gates[:, :HIDDEN]), _sigmoid(gates[:, HIDDEN:2 * HIDDEN] + 1), _sigmoid(gates[:, 2 * HIDDEN:3 * HIDDEN])
            g, before = np.tanh(gates[:, 3 * HIDDEN:]), cell
            kept.append((t, state, before, i, f, o, g))
            cell = f * cell + i * g
            state = o * np.tanh(cell)
            out[:, t] = state
        return out, kept

    def emissions(self, signs: np.ndarray) -> np.ndarray:
        hidden = np.concatenate((self._run(signs, "f")[0], self._run(signs, "b")[0]), 2)
        return hidden @ self.p["out"] + self.p["bias"]

    def _gradients(self, signs: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        runs = {side: self._run(signs, side) for side in "fb"}
        hidden = np.concatenate((runs["f"][0], runs["b"][0]), 2)
        score, move = hidden @ self.p["out"] + self.p["bias"], self.p["move"]
        rows, length = signs.shape
        ahead, after = np.zeros((length, rows, TAGS)), np.zeros((length, rows, TAGS))
        ahead[0] = score[:, 0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + move, 1) + score[:, t]
            s = length - 1 - t
            after[s] = np.logaddexp.reduce(move + (score[:, s + 1] + after[s + 1])[:, None, :], 2)
        total = np.logaddexp.reduce(ahead[-1], 1)
        off = np.exp(ahead + after - total[None, :, None]).transpose(1, 0, 2)
        np.put_along_axis(off, tags[:, :, None], np.take_along_axis(off, tags[:, :, None], 2) - 1, 2)
        for t in range(1, length):
            both = ahead[t - 1][:, :, None] + move + (score[:, t] + after[t])[:, None, :] - total[:, None, None]
            grads["move"] += np.exp(both).sum(0)
            np.add.at(grads["move"], (tags[:, t - 1], tags[:, t]), -1)
        grads["out"], grads["bias"] = np.einsum("rth,rtk->hk", hidden, off), off.sum((0, 1))
        back = off @ self.p["out"].T
        for side, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            state, cell = np.zeros((rows, HIDDEN)), np.zeros((rows, HIDDEN))
            for t, old, before, i, f, o, g in reversed(runs[side][1]):
                state = state + back[:, t, part]
                bent = np.tanh(f * before + i * g)
                cell = cell + state * o * (1 - bent ** 2)
                gates = np.concatenate((cell * g * i * (1 - i), cell * before * f * (1 - f), state * bent * o * (1 - o), cell * i * (1 - g ** 2)), 1)
                np.add.at(grads["input" + side], signs[:, t], gates)
                grads["again" + side] += old.T @ gates
                state, cell = gates @ self.p["again" + side].T, cell * f
        return {k: v / rows for k, v in grads.items()}

    def train(self, signs: np.ndarray, tags: np.ndarray, steps: int = 400, rows: int = 48, rate: float = 0.02, seed: int = 4) -> None:
        """Adam on the negative log likelihood of the tag paths of windows."""
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(signs), rows)
            for k, grad in self._gradients(signs[chosen], tags[chosen]).items():
                grad = np.clip(grad, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad ** 2
                self.p[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def _path(self, score: np.ndarray) -> np.ndarray:
        best, trail = score[0], []
        for row in score[1:]:
            ways = best[:, None] + self.p["move"]
            trail.append(ways.argmax(0))
            best = ways.max(0) + row
        tags = [int(best.argmax())]
        for step in reversed(trail):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Tagged spans of each text. Windows without a digit, an ``@`` or a written-out sign are not read."""
        places: list[tuple[int, int]] = []
        for k, text in enumerate(texts):
            near = {max(0, m.start() // STEP - d) for m in _hints.finditer(text) for d in (0, 1)}
            places += [(k, STEP * w) for w in sorted(near)]
        found: list[list[Span]] = [[] for _ in texts]
        if not places:
            return found
        signs = np.full((len(places), WINDOW), CLASSES)
        for row, (k, start) in enumerate(places):
            part = _classes(texts[k][start:start + WINDOW])
            signs[row, :len(part)] = part
        scores = np.concatenate([self.emissions(signs[r:r + 512]) for r in range(0, len(signs), 512)])
        cuts = [r for r in range(1, len(places)) if places[r][0] != places[r - 1][0] or places[r][1] > places[r - 1][1] + STEP]
        for low, high in zip([0, *cuts], [*cuts, len(places)]):
            k, first = places[low]
            total, times = np.zeros((WINDOW + STEP * (high - low - 1), TAGS)), np.zeros((WINDOW + STEP * (high - low - 1), 1))
            for row in range(low, high):
                at = places[row][1] - first
                total[at:at + WINDOW] += scores[row]
                times[at:at + WINDOW] += 1
            size = min(len(total), len(texts[k]) - first)
            tags = self._path(total[:size] / times[:size])
            at = 0
            while at < size:
                if tags[at]:
                    kind, end = (tags[at] - 1) // 2, at + 1
                    while end < size and tags[end] == 2 + 2 * kind:
                        end += 1
                    if _hints.search(texts[k], first + at, first + end):
                        found[k].append((KINDS[kind], first + at, first + end))
                    at = end
                else:
                    at += 1
        return found


def unusual_form(kind: str, random: Random) -> str:
    """Made-up personal data in a form that the patterns do not take."""
    digits = lambda n: "".join(random.choices("0123456789", k=n))
    word = lambda: "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(3, 9)))
    if kind == "email":
        at, dot = random.choice([(" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] "), (" @ ", " . "), (" AT ", " DOT "),
                                 (" (at) ", "."), (" [at] ", "."), (" at ", "."), (" @ ", "."), ("(at)", "."), ("[at]", ".")])
        name = random.choice([word(), word() + digits(2), word() + random.choice([".", "_", dot]) + word()])
        return name + at + word() + dot + random.choice(["com", "org", "net", "de", "co" + dot + "uk"])
    if kind == "ip":
        return random.choice([" . ", "[.]", "(.)", ". "]).join(str(random.randrange(256)) for _ in range(4))
    if kind == "card":
        start = digits(15)
        number = next(start + d for d in "0123456789" if _luhn(start + d))
        return random.choice([".", "/", "  ", " - ", "_"]).join(number[k:k + 4] for k in range(0, 16, 4))
    a, b, c = digits(3), digits(3), digits(4)
    return random.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}", f"0{a}/{b}{c}",
                          f"00{digits(2)} {a} {b} {c}", f"1-{a}-{b}-{c}"])


def learn_tagger(texts: list[str]) -> Tagger:
    """Train the tagger on windows of texts, labelled with the spans that the patterns find, and on the same
    texts with made-up data in other forms. Windows with unlabelled text that may be personal data are left out."""
    signs, tags, random = [], [], Random(5)

    def add(text: str, spans: list[Span], at: int) -> None:
        start = max(0, at - random.randrange(40))
        part = slice(start, start + WINDOW)
        classes, labels = _classes(text[part]), _tags(spans, len(text))[part]
        if all(labels[m.start():m.end()].any() for m in _doubtful.finditer(text[part])):
            signs.append(np.pad(classes, (0, WINDOW - len(classes)), constant_values=CLASSES))
            tags.append(np.pad(labels, (0, WINDOW - len(labels))))

    for text in texts:
        last = -WINDOW
        spans = pattern_spans(text)
        for match in _hints.finditer(text):
            if match.start() > last + WINDOW // 2:
                last = match.start()
                low = max(0, last - WINDOW)
                near = [(k, max(0, s - low), e - low) for k, s, e in spans if e > low and s < last + WINDOW]
                add(text[low:last + 2 * WINDOW], near, last - low)
        for kind in KINDS:
            # Between two words, so that the words around it are the text's own.
            at = text.find(" ", random.randrange(len(text) + 1)) + 1
            form, before, after = unusual_form(kind, random), text[max(0, at - WINDOW):at], text[at:at + WINDOW]
            span = (kind, len(before), len(before) + len(form))
            end = random.choice([" ", ", ", ". "])
            behind = [(k, s + span[2] + len(end), e + span[2] + len(end)) for k, s, e in pattern_spans(after)]
            add(before + form + end + after, [*pattern_spans(before), span, *behind], span[1])
    tagger = Tagger()
    if signs:
        tagger.train(np.array(signs), np.array(tags))
    else:
        tagger.p["bias"][0] = 50.0
    return tagger


def all_spans(text: str, tagged: list[Span]) -> list[Span]:
    """The patterns' spans, and tagged ones that touch none of them and have the digits their kind needs."""
    base, extra = pattern_spans(text), []
    for kind, start, end in tagged:
        # Tagged spans may end within a word or number; they take it whole.
        while start and text[start].isalnum() and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        part = text[start:end]
        digits = sum("0" <= c <= "9" for c in part)
        plausible = {"email": bool(re.search(r"@|\b(?:at|AT)\b", part) and re.search(r"\.|\b(?:dot|DOT)\b", part)), "ip": part.count(".") == 3 and 4 <= digits <= 12,
                     "card": 14 <= digits <= 19 and _luhn(re.sub("[^0-9]", "", part)), "phone": 9 <= digits <= 15}[kind] and not re.search(r"[A-Za-z]", part if kind != "email" else "")
        if plausible and all(end <= s or start >= e for _, s, e in base):
            extra.append((kind, start, end))
    return sorted([*base, *extra], key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled_texts: int = 1500,
                       longest_text: int = 20_000) -> DataFrame:
    """Find personal data in every whole text: the id, ``base`` and ``spans`` (arrays of kind, start and end
    in code points, by start; the second holds the tagger's additions too) and ``redacted``, the text
    without them. A null text has no spans and stays null. Repeated rows stay; no rows give no rows.

    The tagger learns from at most ``labelled_texts`` texts of up to ``longest_text`` characters with a digit or
    ``@``, out of four times as many rows chosen by a hash of the id: the same spans are found on every run.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = hash_sample(rows.select("id"), 4 * labelled_texts, "id")
    fit = rows.join(F.broadcast(drawn.distinct()), "id").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest_text))
    sample = fit.orderBy(F.xxhash64("id"), "text").select("text").limit(labelled_texts).toPandas()
    sent = docs.sparkSession.sparkContext.broadcast(learn_tagger(sorted(sample["text"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = [all_spans(t, tagged) for t, tagged in zip(texts, sent.value.spans(texts))]
            named = [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans]
            base = [[{"kind": k, "start": s, "end": e} for k, s, e in pattern_spans(t)] if found else [] for t, found in zip(texts, spans)]
            yield pd.DataFrame({"id": batch["id"], "base": base, "spans": named,
                                "redacted": [t if not found else redact(t, found) for t, found in zip(batch["text"], spans)]})

    kind, spans = rows.schema["id"].dataType.simpleString(), "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInPandas(run, f"id {kind}, base {spans}, spans {spans}, redacted string").withColumnRenamed("id", id_col)
