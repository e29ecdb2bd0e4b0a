"""Calls to outside models, run per partition: text generation and document embeddings.

Backends are plain picklable objects. Each task builds its client once per partition
(``open()``), sends its prompts in batches and returns the raw text; the caller stores it
before any parsing, so a reply is generated once and can be re-parsed at will.
"""

from __future__ import annotations

import json
import re
import urllib.request
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WORD = re.compile(r"\w+", re.UNICODE)


class HashingEmbedder:
    """Token-hashing text embedding: each word adds a signed unit to one of ``dim`` slots,
    then the vector is L2-normalised. Needs no model files and gives the same vector for the
    same text on every executor."""

    def __init__(self, dim: int = 256, seed: int = 17):
        self.dim = dim
        self.seed = seed

    def embed(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            for word in _WORD.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(word, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms == 0, 1.0, norms)


class HttpGenerateBackend:
    """A text-generation service speaking JSON over HTTP (``{"model", "prompt"} -> {"response"}``)."""

    def __init__(self, url: str, model: str, timeout_s: float = 120.0):
        self.url = url
        self.model_name = model
        self.timeout_s = timeout_s

    def open(self):
        return self

    def generate(self, prompts: list[str]) -> list[str]:
        out = []
        for p in prompts:
            body = json.dumps({"model": self.model_name, "prompt": p, "stream": False}).encode("utf-8")
            req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                out.append(json.loads(resp.read().decode("utf-8")).get("response", ""))
        return out


REPLY_SCHEMA = "family string, device_id string, model_name string, prompt string, raw_response string"


def generate_replies(prompts: DataFrame, backend) -> DataFrame:
    """One backend call per prompt row (``family, device_id, prompt``), in per-partition batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = backend.open()
        for pdf in batches:
            replies = client.generate(pdf["prompt"].tolist())
            yield pd.DataFrame({
                "family": pdf["family"], "device_id": pdf["device_id"], "model_name": backend.model_name,
                "prompt": pdf["prompt"], "raw_response": replies,
            })

    return prompts.select("family", "device_id", "prompt").mapInPandas(run, REPLY_SCHEMA).withColumn(
        "requested_at", F.localtimestamp()
    )


def embedding_udf(embedder: HashingEmbedder):
    """Iterator pandas UDF: text -> ``array<float>``, Arrow batches, one embedder per task."""

    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vecs = embedder.embed(texts.fillna("").tolist())
            yield pd.Series(list(vecs))

    return embed
