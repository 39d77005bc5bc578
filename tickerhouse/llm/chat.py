"""Format conversations as training text, with a loss flag for each segment.

A template declares how a turn is marked, which roles are learned from and which role
may follow which. A finite-state machine over the roles checks the order of turns. Rows
are streamed in order, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ChatTemplate:
    """``<turn ROLE>``, the text, ``</turn>``; the assistant's texts are learned.

    Backslashes in texts are doubled and control strings broken up by one after their
    ``<``, so a text never holds a mark and always reads back as it was.
    """
    learned: frozenset[str] = frozenset({"assistant"})
    # The machine's state is the role that spoke last; "" before the first turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def segments(self, role: str, text: str) -> list[dict]:
        name = role.replace("\\", "\\\\").replace(">", "\\>").replace("<", "\\<")
        body = re.sub(r"<(?=turn |/turn>)", r"<\\", text.replace("\\", "\\\\"))
        return [{"text": f"<turn {name}>\n", "loss": False}, {"text": body, "loss": role in self.learned},
                {"text": "\n</turn>\n", "loss": False}]

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, text = re.fullmatch(r"<turn ((?:[^\\>]|\\.)*)>\n(.*)\n</turn>\n", formatted, re.DOTALL).groups()
        return re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL), self.unescape(text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in order within its partition.

    Returns ``conv_id``, ``turn``, ``segments`` (text and loss flag, to be joined as they
    stand) and ``in_order``: whether the template lets this role follow the last one.
    Turns out of order are formatted too. A null text or role is empty; a null conv_id is
    one conversation; equal turn numbers are ordered by role, then text.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), ""
        for batch in batches:
            segments, in_order = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                state = "" if conv != last else state
                in_order.append(role in template.follows.get(state, ()))
                segments.append(template.segments(role, text))
                last, state = conv, role
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(segments, kind),
                                              pa.array(in_order, pa.bool_())], ["conv_id", "turn", "segments", "in_order"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, "
                                "segments array<struct<text: string, loss: boolean>>, in_order boolean")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each conversation reads back as: digests of its turns and of the text under the loss mask.

    Takes the rows of ``format_conversations`` as they come, in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        now = None

        def closed() -> list:
            return [*now[:2], now[2].hexdigest(), now[3], now[4].hexdigest(), *now[5:]]

        for batch in batches:
            done = []
            for conv, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order"))):
                if now is None or now[0] != conv:
                    done += [closed()] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                role, text = template.read(whole)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(whole)
                now[6] &= in_order
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], kinds)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, closed()))], kinds)

    kind = dict(formatted.dtypes)["conv_id"]
    ddl = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")
    kinds = to_arrow_schema(StructType.fromDDL(ddl))
    return formatted.mapInArrow(run, ddl)
