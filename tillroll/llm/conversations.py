"""Format conversations for training: one text per conversation, and which parts of it a model learns to write.

Texts are data: control strings inside them are escaped, so that no user can
end a turn or open another. The escape can be undone, and the formatted text
read back into its turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.templates import compile_template

#: Strings that chat formats in common use give a meaning; the template's own are the first three.
CONTROL = (
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)

CHAT = (
    "{% for turn in turns %}"
    "<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}"
    "<|im_end|>"
    "{% endfor %}"
)

TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
# The first character of a control string with the backslashes after it, by which the rest is told.
_HEADS = {head: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == head) for head in sorted({c[0] for c in CONTROL})}
_ANY = re.compile("|".join(rf"{re.escape(head)}\\*(?={rest})" for head, rest in _HEADS.items()))
_ESCAPED = re.compile("|".join(rf"{re.escape(head)}\\+(?={rest})" for head, rest in _HEADS.items()))


def escape(text: str) -> str:
    """Adds a backslash after the first character of every control string, escaped or not."""
    return _ANY.sub(lambda start: start[0] + "\\", text)


def unescape(text: str) -> str:
    """Takes back one backslash from every escaped control string."""
    return _ESCAPED.sub(lambda start: start[0][:-1], text)


def format_conversations(messages: DataFrame, template: str = CHAT) -> DataFrame:
    """(conv_id, formatted, learned): each conversation as one text, and the spans of it under the loss.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.
    Rows go by turn, null first, and by role and text where turns are equal;
    repeated rows are repeated turns. Null roles and texts are empty. Rows with
    a null conv_id are one conversation. Spans are (start, end) in code points.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, learned array<struct<start:bigint,end:bigint>>")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        write = compile_template(template, {"escape": escape})
        for batch in batches:
            done = [write({"turns": list(turns)}) for turns in batch]
            spans = [[{"start": start, "end": end} for start, end in out.spans] for out in done]
            yield pd.DataFrame({"formatted": [out.text for out in done], "learned": spans})

    return turns.select("conv_id", render("turns").alias("_out")).select("conv_id", "_out.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a text that the chat template has written."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digest(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of conversations as read back from their formatted texts.

    Returns conv_id, ``n_turns``, ``turns_sha256`` (role and text of each turn, a
    line feed after each), ``loss_chars`` and ``loss_sha256`` (the text under the
    loss, unescaped) and ``formatted_chars``.
    """

    @F.pandas_udf("n_turns bigint, turns_text string, loss_text string")
    def read(texts: pd.Series, learned: pd.Series) -> pd.DataFrame:
        turns = [read_turns(text) for text in texts]
        return pd.DataFrame({
            "n_turns": [len(t) for t in turns],
            "turns_text": ["".join(f"{role}\n{text}\n" for role, text in t) for t in turns],
            "loss_text": ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, learned)],
        })

    return formatted.select("conv_id", "formatted", read("formatted", "learned").alias("_read")).select(
        "conv_id",
        "_read.n_turns",
        F.sha2("_read.turns_text", 256).alias("turns_sha256"),
        F.length("_read.loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("_read.loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
