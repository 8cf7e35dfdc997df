"""Support vector machine over a gap-tolerant subsequence string kernel.

A word is like a landmark word when it holds the landmark's subsequences of three
characters within a short window. Characters skipped in the word hardly count
(`DECAY`), and its other subsequences do not count at all, so that a short word
stays close to the original when one or several characters are inserted
("idiot", "idxiot", "ixdioxt"). Marks are left out of words beforehand
("i.d.i.o.t"). A sentence is compared with another through the sum over their word
pairs, so its score is the sum of its words' scores and each distinct word has to
be scored only once. A document is judged by its sentences' mean on an exponential scale
(`evidence_of`): one clear insult is enough in a text of usual length, while joining
clean texts never scores above the worst of them.

The kernel is approximated from a bounded set of landmark words (Nystroem), and
the machine is trained on sentences. Only documents carry labels: every sentence
of a clean document is a negative example, while in a toxic document the
sentences that count as positive are chosen anew after each fit.

Everything here works on plain strings and arrays; `toxicity` runs it on Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import punctuation
from zlib import crc32

import numpy as np

WINDOW = 6  # characters that a subsequence of three may span
DECAY = 0.98  # weight per character skipped in a word
LEFT_OUT = 0.6  # weight per character skipped in a landmark, which words may leave out
MOST_LEFT_OUT = 1  # more skipped characters in a landmark do not count
SLOTS = 1 << 18  # hashed subsequences
FLOOR = 0.65  # less similar words count as unrelated
CLEAR = 5  # standard deviations by which a landmark occurs too often in toxic documents
SHARPNESS = 6  # power of the normalised kernel; only close words respond
CAUTION = 300  # by how much errors on clean sentences together weigh more than those on toxic ones
ALIKE = 0.95  # landmarks are less similar than this to each other

# Within a window that starts at a character: the other two offsets.
_STEPS = [(i, j) for i in range(1, WINDOW - 1) for j in range(i + 1, WINDOW)]
LONGEST = 24  # words; longer sentences are cut
PIECE, SHARED = 32, 16  # characters; longer words are read in pieces that overlap
POOLING = 4.0  # how much a document's strongest sentences outweigh its others
_ENDS = (".", "!", "?", ".\"", "!\"", "?\"")
_NO_MARKS = str.maketrans("", "", punctuation)


class Vocabulary(dict):
    """Numbers words as they come, and knows which ones end a sentence or are single letters.

    `words` has them in lower case, without the marks around and inside them.
    """

    def __init__(self) -> None:
        super().__init__()
        self.words: list[str] = []
        self.ends = np.zeros(1024, bool)
        self.letter = np.zeros(1024, bool)
        self.long = np.zeros(1024, bool)

    def __missing__(self, word: str) -> int:
        i = self[word] = len(self.words)
        if i == len(self.ends):
            self.ends, self.letter, self.long = (np.concatenate([x, np.zeros(i, bool)]) for x in (self.ends, self.letter, self.long))
        self.long[i] = len(word) > PIECE
        self.words.append("" if self.long[i] else word.lower().translate(_NO_MARKS) or word)
        self.ends[i], self.letter[i] = word.endswith(_ENDS), len(word) == 1 and word.isalpha()
        return i

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of a text and where its sentences start. Four or more
        letters spelled out one by one ("i d i o t") are read as one word, and words
        of more than `PIECE` characters as several."""
        words = text.split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.long[ids].any():
            words = [piece for word in words for piece in pieces_of(word)]
            ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        single = self.letter[ids]
        if single.sum() >= 4:
            edge = np.flatnonzero(np.diff(single, prepend=False, append=False))
            runs = [(i, j) for i, j in zip(edge[::2], edge[1::2], strict=True) if j - i >= 4]
            for i, j in runs:
                ids[i] = self["".join(words[i:j])]
            if runs:
                ids = np.delete(ids, np.concatenate([np.arange(i + 1, j) for i, j in runs]))
        if not len(ids):
            return ids, ids
        opens = np.concatenate([[True], self.ends[ids[:-1]]])
        at = np.arange(len(ids))
        opens |= (at - np.maximum.accumulate(np.where(opens, at, 0))) % LONGEST == 0
        return ids, np.flatnonzero(opens)


def pieces_of(word: str) -> list[str]:
    """A word, or its overlapping pieces if it is long."""
    return [word[at : at + PIECE] for at in range(0, max(1, len(word) - SHARED), PIECE - SHARED)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and number of skipped characters of every windowed subsequence."""
    padded = [f"^{w}$" for w in words]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters from here to the word's end
    owners, slots, skipped = [], [], []
    for i, j in _STEPS:
        at = np.flatnonzero(left > j)
        mixed = (codes[at] * np.uint64(0x9E3779B1) + codes[at + i]) * np.uint64(0x85EBCA77) + codes[at + j]
        mixed ^= mixed >> np.uint64(29)
        owners.append(owner[at])
        slots.append(((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(46)).astype(np.int64))
        skipped.append(np.full(len(at), j - 2))
    return np.concatenate(owners), np.concatenate(slots), np.concatenate(skipped)


def _tightest(owner: np.ndarray, slot: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences sorted by word, each only where it skips the fewest characters."""
    order = np.lexsort((skipped, slot, owner))
    owner, slot, skipped = owner[order], slot[order], skipped[order]
    first = (np.diff(owner, prepend=-1) != 0) | (np.diff(slot, prepend=-1) != 0)
    return owner[first], slot[first], skipped[first]


@dataclass
class SentenceMachine:
    """A fitted machine: landmark words, their weights, and the calibration to 0..1."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    _table: tuple[np.ndarray, ...] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._table = _landmark_table(self.landmarks)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's share of its sentence's score."""
        return (_similarity(words, *self._table) @ self.weights) if words else np.zeros(0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * evidence + b, -30, 30)))


def _landmark_table(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row per hashed subsequence (-1 where no landmark has it), landmark weights per row, and each row's largest weight."""
    owner, slot, skipped = _tightest(*subsequences(landmarks))
    counts = skipped <= MOST_LEFT_OUT
    owner, slot, skipped = owner[counts], slot[counts], skipped[counts]
    weight = LEFT_OUT**skipped
    weight /= np.bincount(owner, weight * DECAY**skipped, len(landmarks))[owner]  # a landmark's similarity to itself is one
    used, where = np.unique(slot, return_inverse=True)
    rows = np.full(SLOTS, -1, np.int32)
    rows[used] = np.arange(len(used))
    table = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(table, (where, owner), weight)
    return rows, table, table.max(axis=1)


def _similarity(words: list[str], rows: np.ndarray, table: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """Normalised kernel between words and landmarks, raised to `SHARPNESS`; zero below `FLOOR`.
    Words whose largest possible similarity is below the floor are left out early."""
    out = np.zeros((len(words), table.shape[1]), np.float32)
    for start in range(0, len(words), 2048):
        owner, slot, skipped = subsequences(words[start : start + 2048])
        row = rows[slot]
        hit = row >= 0
        owner, row, skipped = owner[hit], row[hit], skipped[hit]
        near = np.bincount(owner, DECAY**skipped * largest[row]) >= FLOOR if len(owner) else hit[:0]
        hit = near[owner]
        owner, row, skipped = _tightest(owner[hit], row[hit], skipped[hit])
        if len(owner):
            weight = (DECAY**skipped).astype(np.float32)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            found = np.minimum(np.add.reduceat(table[row] * weight[:, None], first, axis=0), 1)
            out[start + owner[first]] = np.where(found >= FLOOR, found, 0) ** SHARPNESS
    return out


def evidence_of(scores: np.ndarray, starts: np.ndarray, bias: float) -> float:
    """A document's evidence from its words' scores. A document without words has that of a plain sentence."""
    return pooled(np.add.reduceat(scores, starts)) + bias if len(scores) else bias


def pooled(sentences: np.ndarray) -> float:
    """The sentences' mean on an exponential scale: between their mean and the strongest one."""
    most = sentences.max()
    return float(most + np.log(np.exp(POOLING * (sentences - most)).mean()) / POOLING)


def choose_landmarks(documents: list[np.ndarray], toxic: np.ndarray, vocabulary: Vocabulary, count: int) -> list[str]:
    """Words seen one-sidedly in toxic documents, each unlike those chosen before it."""
    words, same = np.unique(vocabulary.words, return_inverse=True)
    words, total = words.tolist(), len(words)
    documents = [same[d] for d in documents]
    inside, outside = (np.bincount(np.concatenate([np.unique(d) for d, y in zip(documents, toxic, strict=True) if y == side]), minlength=total) for side in (True, False))
    expected = (inside + outside) * toxic.mean()
    lift = (inside - expected) / np.sqrt(np.maximum(expected, 1e-9))
    order = np.lexsort((np.arange(total), -lift))[: 8 * count]
    clear = max(32, int((lift[order] >= CLEAR).sum()))
    marked = list(dict.fromkeys(words[i] for i in order[:clear] if inside[i]))
    table = _landmark_table(marked)
    alike = _similarity(marked, *table)
    chosen, nearest = [], np.zeros(len(marked))
    for i in range(len(marked)):
        if nearest[i] < ALIKE**SHARPNESS and len(chosen) < count:
            chosen.append(marked[i])
            nearest = np.maximum(nearest, alike[:, i])
    return chosen


def without_copies(texts: list[str]) -> list[int]:
    """Numbers of the texts that are no (near) copy of an earlier one. Copies of one toxic
    text would make all of its words look toxic. Texts that agree in three min-hashes of
    their words count as copies; others seldom do."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        words = [w.encode("utf-8", "surrogatepass") for w in set(text.lower().split())]
        mark = tuple(min((crc32(w, salt) for w in words), default=0) for salt in (1, 2, 3))
        if mark not in seen:
            kept.append(i)
        seen.add(mark)
    return kept


def fit_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of the squared-hinge machine with L2 penalty, by Newton steps; the last column is the bias."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(y), bool)
    for _ in range(steps):
        a = x[active] * cost[active, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit(texts: list[str], toxic: np.ndarray, landmarks: int = 256, rounds: int = 4, penalty: float = 1.0) -> SentenceMachine | None:
    """Fit on labelled documents; None when only one label occurs."""
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], np.asarray(toxic, bool)[kept]
    if toxic.all() or not toxic.any():
        return None
    vocabulary = Vocabulary()
    read = [vocabulary.sentences(t or "-") if (t or "").strip() else vocabulary.sentences("-") for t in texts]
    marks = choose_landmarks([ids for ids, _ in read], toxic, vocabulary, landmarks)
    table = _landmark_table(marks)
    among = _similarity(marks, *table).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])  # landmark similarities -> Nystroem features
    # Few words are like any landmark; the others, and sentences made of them, have no features.
    found, place = [np.zeros((1, root.shape[1]), np.float32)], np.zeros(len(vocabulary.words), np.int64)
    for at in range(0, len(place), 8192):
        alike = _similarity(vocabulary.words[at : at + 8192], *table)
        rows = np.flatnonzero(alike.any(axis=1))
        place[at + rows] = sum(map(len, found)) + np.arange(len(rows))
        found.append((alike[rows] @ root).astype(np.float32))
    words = np.concatenate(found)
    sentences, owner, plain = [], [], 0
    for doc, (ids, starts) in enumerate(read):
        known = place[ids]
        told = np.logical_or.reduceat(known > 0, starts)
        plain += 0 if toxic[doc] else int((~told).sum())
        for n in np.flatnonzero(told):
            end = starts[n + 1] if n + 1 < len(starts) else len(ids)
            sentences.append(words[known[starts[n] : end]].sum(axis=0))
            owner.append(doc)
    # The last row stands for all clean sentences without features.
    x = np.column_stack([np.array([*sentences, np.zeros(words.shape[1])]), np.ones(len(sentences) + 1)])
    owner = np.array(owner, np.int64)
    suspect = np.append(toxic[owner], False)
    positive, w, best = suspect.copy(), np.zeros(x.shape[1]), np.zeros(len(read))
    for _ in range(rounds):
        used = ~suspect | positive
        y = np.where(positive, 1.0, -1.0)
        times = np.append(np.ones(len(owner)), plain)
        balance = times[y < 0].sum() / max(1, positive.sum()) / CAUTION
        w = fit_hinge(x[used], y[used], penalty * np.where(y > 0, balance, times)[used])
        margin = x @ w
        best = np.full(len(read), w[-1])
        np.maximum.at(best, owner, margin[:-1])
        positive[:-1] = suspect[:-1] & ((margin[:-1] > 0) | (margin[:-1] == best[owner]))
    machine = SentenceMachine(marks, root @ w[:-1], float(w[-1]))
    scores = (words @ w[:-1])[place]
    machine.scale = _calibrate(np.array([evidence_of(scores[ids], starts, machine.bias) for ids, starts in read]), toxic)
    return machine


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic scale of the documents' evidence, with the labels softened as Platt proposed."""
    n, p = len(toxic), toxic.sum()
    target = np.where(toxic, (p + 1) / (p + 2), 1 / (n - p + 2))
    x, w = np.column_stack([evidence, np.ones(n)]), np.zeros(2)
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (q * (1 - q))[:, None]) + 1e-3 * np.eye(2), x.T @ (q - target) + 1e-3 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
