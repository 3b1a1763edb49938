"""Language identification in two steps: the language family first, then the language.

Both steps use one-versus-one linear support vector machines over hashed letter
trigrams of the whole text, so closely related languages are told apart by a model that
has seen only them. The models are fitted on a bounded sample of labelled documents.

Defined results: a null text, or one without any letter, is `und` with score 0; so is
every text if nothing was labelled. If one language was learned, all other texts get it
with score 1.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of common languages by ISO 639-1 code; any other is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
FEATURES = 4096
#: Labelled documents of each language that the models are fitted on, on average.
SAMPLE = 400
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
BLOCK = 1 << 20


def trigrams(text: str | None) -> np.ndarray:
    """Hashed counts of byte trigrams of the letters, scaled to length 1."""
    data = np.frombuffer((text or "").encode().translate(LETTERS), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        part = data[at:at + BLOCK + 2].astype(np.uint32)
        key = (part[:-2] << 16) + (part[1:-1] << 8) + part[2:]
        counts += np.bincount((key * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return counts / max(np.linalg.norm(counts), 1e-9)


@dataclass
class Choice:
    """One-versus-one classifiers between some labels; a positive margin favours the first."""

    labels: list[str]
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The label with most votes, ties by total margin, and its weakest probability."""
        votes = {label: [0, 0.0, 1.0] for label in self.labels}
        for pair, (weights, intercept) in self.pairs.items():
            margin = float(weights @ x + intercept)
            for label, m in zip(pair, (margin, -margin), strict=True):
                own = votes[label]
                votes[label] = [own[0] + (m > 0), own[1] + m, min(own[2], 1 / (1 + np.exp(-4 * m)))]
        best = max(votes, key=lambda label: votes[label][:2])
        return best, votes[best][2]


@dataclass
class LanguageModel:
    family: Choice
    languages: dict[str, Choice]

    def predict(self, text: str | None) -> dict:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {"lang": UNKNOWN, "score": 0.0}
        x = trigrams(text)
        family, sure = self.family.choose(x)
        language, surer = self.languages[family].choose(x)
        return {"lang": language, "score": min(sure, surer)}


def separate(x: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradient steps.
    Rows have length 1, and both sides weigh the same whatever their number of rows."""
    y = np.where(first, 1.0, -1.0)
    share = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1))
    x = np.hstack([x, np.ones((len(x), 1))])
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * ((share * y * slack) @ x)
        w, before = ahead - slope / (4 + penalty), w
        ahead = w + step / (step + 3) * (w - before)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit the models on about `sample` documents of each language, whose trigram counts
    (8 kB each) come to the driver."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: trigrams(text).astype(np.float16).tobytes())

    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    families = defaultdict(list)
    for code in sorted(counts):
        families[FAMILY.get(code, code)].append(code)
    rows = (labelled.sampleBy("lang", {code: min(1.0, sample / n) for code, n in counts.items()}, seed=7)
            .select("lang", features("text").alias("features")).toPandas())
    x = np.array([np.frombuffer(b, np.float16) for b in rows["features"]], np.float64).reshape(-1, FEATURES)

    def fit(groups: dict[str, list[str]]) -> Choice:
        choice = Choice(sorted(groups))
        for a, b in combinations(choice.labels, 2):
            first, second = rows["lang"].isin(groups[a]).to_numpy(), rows["lang"].isin(groups[b]).to_numpy()
            choice.pairs[a, b] = separate(x[first | second], first[first | second])
        return choice

    return LanguageModel(fit(families), {f: fit({code: [code] for code in codes}) for f, codes in families.items()})


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Language and score (0 to 1) of each whole text."""

    @F.pandas_udf("struct<lang: string, score: double>")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score"])

    return identified(text)
