"""Token sequences of conversations, with a mask of the tokens to learn from.

Roles and texts are encoded one by one, and ids beyond the tokenizer's vocabulary mark the
parts of a turn, so no text can produce a mark. The readable form writes the marks as control
strings; where a text holds such a string itself, a backslash is put after its first character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

# Rows are encoded and decoded for about this many bytes at a time.
PIECE_BYTES = 1 << 20


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, PIECE_BYTES * batch.num_rows // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings before a role, between role and text, and after the text."""

    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    tokenizer_file: str = field(
        default_factory=lambda: os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.role, self.text, self.end

    def escape(self, text: str) -> str:
        """Put one more backslash into every control string, escaped ones included."""
        for c in self.controls:
            text = re.sub(f"{re.escape(c[0])}(\\\\*){re.escape(c[1:])}", lambda m, c=c: f"{c[0]}{m[1]}\\{c[1:]}", text)
        return text

    def unescape(self, text: str) -> str:
        for c in self.controls:
            text = re.sub(f"{re.escape(c[0])}(\\\\*)\\\\{re.escape(c[1:])}", lambda m, c=c: f"{c[0]}{m[1]}{c[1:]}", text)
        return text

    def tokenizer(self) -> Tokenizer:
        # Tasks already keep every core busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(self.tokenizer_file)
        tokenizer.encode_special_tokens = True
        return tokenizer


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``conv_id``, ``tokens``, ``learned`` and ``formatted`` of each conversation.

    ``turns(conv_id, turn, role, text)`` has a row per turn; they are ordered by turn (null
    first), ties by role and text. A null role or text counts as empty, and repeated rows are
    turns of their own; rows without conv_id form one conversation. ``tokens`` holds the
    spliced ids, ``learned`` a flag per token that is set on the texts of the learned roles,
    and ``formatted`` the readable form. Other columns are ignored.
    """
    template = template or ChatTemplate()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = template.tokenizer()
        for batch in _pieces(batches):
            parts = [[template.escape(x or "") for x in batch.column(k).to_pylist()] for k in (2, 3)]
            ids = [[x.ids for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)] for part in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, parts),
                 *[pa.array(x, pa.list_(pa.int32())) for x in ids]],
                ["conv_id", "turn", "role", "text", "role_ids", "text_ids"],
            )

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = template.tokenizer().get_vocab_size()
        learned_roles = {template.escape(x) for x in template.learned_roles}
        role_mark, text_mark, end_mark = np.arange(first, first + 3, dtype=np.int32)[:, None]
        for batch in _pieces(batches):
            tokens, learned, formatted = [], [], []
            for k in range(batch.num_rows):
                _, roles, texts, *encoded = batch.column(1)[k].values.flatten()
                role_ids, text_ids = (np.split(x.values.to_numpy(), x.offsets.to_numpy())[1:-1] for x in encoded)
                ids, steps, written, size = [], [], [], 0
                for role, text, role_part, text_part in zip(roles.to_pylist(), texts.to_pylist(), role_ids, text_ids):
                    ids += [role_mark, role_part, text_mark, text_part, end_mark]
                    start = size + len(role_part) + 2
                    size = start + len(text_part) + 1
                    if role in learned_roles:
                        steps += [(start, 1), (size - 1, -1)]
                    written += [template.role, role, template.text, text, template.end]
                # The mask is the running sum of steps up at a learned text and down after it.
                change = np.zeros(size + 1, dtype=np.int8)
                for place, step in steps:
                    change[place] += step
                tokens.append(np.concatenate(ids))
                learned.append(np.cumsum(change[:-1]).astype(bool))
                formatted.append("".join(written))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.list_(pa.int32())),
                 pa.array(learned, pa.list_(pa.bool_())), pa.array(formatted, pa.string())],
                ["conv_id", "tokens", "learned", "formatted"],
            )

    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        encode,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, "
        "role_ids array<int>, text_ids array<int>",
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids")))
    return encoded.groupBy("conv_id").agg(in_order.alias("turns")).mapInArrow(
        splice, f"conv_id {kinds['conv_id']}, tokens array<int>, learned array<boolean>, formatted string"
    )


def read_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``conv_id``, ``turns`` (array of role and text) and ``learned_text`` from the tokens alone.

    Undoes format_conversations(): learned_text joins the unescaped texts under the mask. Other
    columns of ``formatted`` are kept, unless they have the name of a new one.
    """
    template = template or ChatTemplate()
    others = [c for c in formatted.columns if c not in ("conv_id", "tokens", "learned", "turns", "learned_text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = template.tokenizer()
        first = tokenizer.get_vocab_size()
        for batch in _pieces(batches):
            ids, owners, flags = [], [], []
            for k in range(batch.num_rows):
                tokens = batch.column(1)[k].values.to_numpy()
                mask = batch.column(2)[k].values.to_numpy(zero_copy_only=False)
                marks = np.flatnonzero(tokens >= first)
                for low, high in zip(marks[:-1], marks[1:]):
                    if tokens[low] < first + 2:  # the part after a role or text mark
                        ids.append(tokens[low + 1 : high].tolist())
                        owners.append(k)
                        flags.append(bool(mask[low + 1 : high].any()))
            parts = [template.unescape(x) for x in tokenizer.decode_batch(ids, skip_special_tokens=False)]
            turns: list[list[dict[str, str]]] = [[] for _ in range(batch.num_rows)]
            learned: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for k in range(0, len(parts), 2):
                turns[owners[k]].append({"role": parts[k], "text": parts[k + 1]})
                if flags[k + 1]:
                    learned[owners[k]].append(parts[k + 1])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(["".join(x) for x in learned], pa.string()),
                 *batch.columns[3:]],
                ["conv_id", "turns", "learned_text", *others],
            )

    given = formatted.select("conv_id", "tokens", "learned", *others)
    texts = StructType.fromDDL("turns array<struct<role:string,text:string>>, learned_text string")
    return given.mapInArrow(read, StructType([given.schema[0], *texts, *given.schema[3:]]))
