"""Column expressions over JSON payloads, evaluated inside the JVM (no Python per row).

Payloads are parsed once into Spark's ``VARIANT`` with ``try_parse_json``. Reading a path follows these rules: a
missing member, a JSON null, or a step through a non-object gives SQL NULL; strings come back as stored (no trim,
no case change), other scalars as their JSON text, objects and lists as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload paths the audit queries lift out of every event.
WORKSPACE_PATH = "workspace_id"
FRAMEWORK_PATH = "jurisdiction.framework"
REGION_PATH = "jurisdiction.region"
SEVERITY_PATH = "risk_context.change_severity"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(dotted: str) -> str:
    """``a.b`` -> ``$["a"]["b"]``: a literal variant path for a dotted payload path."""
    return "$" + "".join(f'["{part}"]' for part in dotted.split("."))


def json_path_expr(dotted: Column) -> Column:
    """The same as :func:`json_path` for a path held in a column (criteria keys in configuration tables)."""
    parts = F.split(dotted, r"\.")
    return F.concat(F.lit("$"), F.array_join(F.transform(parts, lambda p: F.concat(F.lit('["'), p, F.lit('"]'))), ""))


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; NULL when it is not JSON. A repeated key keeps its last value."""
    return F.try_parse_json(_col(text))


def with_parsed(df, text: str = "event_data", out: str = "__payload"):
    """``df`` plus ``out``: its JSON ``text`` parsed once into a variant.

    The variant is produced by a one-element generator. Catalyst pushes filters down through projections by
    inlining their expressions, which would put a fresh parse of the payload into every pushed predicate; a
    filter on a generator's output cannot move below the generator, so pushed predicates read the parsed variant
    instead of parsing the text again.
    """
    return df.select("*", F.inline(F.array(F.struct(parse(text).alias(out)))))


def path_text(variant: Column | str, dotted: str) -> Column:
    """The payload value at a dotted path, as text (see the module rules)."""
    return F.try_variant_get(_col(variant), json_path(dotted), "string")


def path_text_dynamic(variant: Column | str, path: Column) -> Column:
    """As :func:`path_text`, for a variant path held in a column."""
    return F.call_function("try_variant_get", _col(variant), path, F.lit("string"))


def member_type(variant: Column | str, dotted: str) -> Column:
    """Type name of the member at a path (``STRING``, ``BIGINT``, ``VOID`` for JSON null, ...); NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(_col(variant), json_path(dotted), "variant"))


def member_present(variant: Column | str, dotted: str) -> Column:
    """True when the member exists, even with a JSON null value."""
    return F.try_variant_get(_col(variant), json_path(dotted), "variant").isNotNull()


def member_string(variant: Column | str, dotted: str) -> Column:
    """The member's value when it is a JSON string, else NULL (numbers, booleans and nulls give NULL)."""
    return F.when(member_type(variant, dotted) == "STRING", path_text(variant, dotted))


def member_integer(variant: Column | str, dotted: str) -> Column:
    """The member's value as INT when it is a JSON integer that fits, else NULL (a quoted number gives NULL)."""
    is_int = member_type(variant, dotted).isin(*_INTEGER_TYPES)  # 1.0 is a decimal
    return F.when(is_int, F.try_variant_get(_col(variant), json_path(dotted), "int"))


def _first_value_ends_early(text: Column) -> Column:
    """Exact but slow test that the first JSON value of ``text`` closes before its last bracket.

    String literals are blanked out, the remaining brackets are folded into a running depth, and the depth must
    not return to zero before the final bracket.
    """
    stripped = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    brackets = F.regexp_replace(stripped, r"[^\[\]{}]", "")
    n = F.length(brackets)

    def step(acc, ch):
        depth = acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"),
            (acc["i"] + 1).alias("i"),
            (acc["early"] | ((depth <= 0) & (acc["i"] + 1 < n))).alias("early"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("i"), F.lit(False).alias("early"))
    return F.aggregate(F.split(brackets, ""), start, step)["early"]


def is_single_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, with nothing but white space around it.

    ``try_parse_json`` reads the first value and ignores what follows it. Parsing ``[text]`` instead and requiring
    exactly one element rejects any trailing text except text that starts with ``]``, because the parser must
    see ``,`` or ``]`` after the element. That remaining case always leaves a ``}`` followed by ``]`` in the raw
    text, and only texts with that pair pay for the exact bracket fold.
    """
    t = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    one_element = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1  # names it once, so it is parsed once
    starts_object = t.rlike(r"^[ \t\n\r]*\{")
    suspicious = t.rlike(r"\}[ \t\n\r]*\]")
    exact = F.when(suspicious, ~_first_value_ends_early(t)).otherwise(F.lit(True))
    return F.coalesce(starts_object & one_element & exact, F.lit(False))


def canonical_payload(text: Column | str, event_id_lower: Column, parsed: Column | str | None = None) -> Column:
    """Canonical JSON text of a payload object with its ``event_id`` lower-cased.

    Two payloads with equal canonical text are equal as JSON values, ignoring member order, white space, number
    spelling and the case of ``event_id``. ``parsed`` is the text as a variant, if the caller has one: it mostly holds
    that id already. Other texts are parsed again with the lower-cased id appended as a repeated member, which wins
    because a repeated key keeps its last value.
    """
    body = F.regexp_replace(_col(text), r"\}[ \t\n\r]*$", "")
    patched = F.concat(body, F.lit(',"event_id":"'), event_id_lower, F.lit('"}'))
    canonical = F.to_json(F.try_parse_json(patched))
    if parsed is None:
        return canonical
    return F.when(member_string(parsed, "event_id") == event_id_lower, F.to_json(_col(parsed))).otherwise(canonical)


CRITERIA_TYPE = "array<struct<key:string,path:string,allowed:array<string>>>"


def criteria_map(criteria_text: Column | str) -> Column:
    """Criteria text as ``map<string, variant>``; NULL when the text is not a JSON object."""
    return F.try_variant_get(F.try_parse_json(_col(criteria_text)), "$", "map<string,variant>")


def criteria_entries(criteria_text: Column | str) -> Column:
    """Parse filter or condition criteria into ``array<struct<key, path, allowed>>``.

    Criteria are a JSON object from a dotted payload path (``key``) to a value or a list of allowed values;
    ``path`` is the same path as a variant path and ``allowed`` the values as text. NULL text or ``{}`` give an
    empty array (everything passes); text that is not a JSON object gives NULL (nothing passes).
    """
    entries = F.map_entries(criteria_map(criteria_text))

    def allowed(val: Column) -> Column:
        elements = F.try_variant_get(val, "$", "array<variant>")
        return F.when(
            elements.isNotNull(), F.transform(elements, lambda e: F.try_variant_get(e, "$", "string"))
        ).otherwise(F.array(F.try_variant_get(val, "$", "string")))

    parsed = F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("key"), json_path_expr(e["key"]).alias("path"), allowed(e["value"]).alias("allowed")
        ),
    )
    return F.when(_col(criteria_text).isNull(), F.array().cast(CRITERIA_TYPE)).otherwise(parsed)


def criteria_pass(criteria: Column, payload: Column) -> Column:
    """True when every criterion holds on a parsed payload: the text at its path equals one allowed value.

    A missing or null path fails, an empty list fails, and no criteria at all pass.
    """
    return F.coalesce(
        F.forall(
            criteria,
            lambda c: F.coalesce(
                F.array_contains(c["allowed"], path_text_dynamic(payload, c["path"])), F.lit(False)
            ),
        ),
        F.lit(False),
    )


def criteria_pass_fields(criteria: Column, fields: Column) -> Column:
    """As :func:`criteria_pass`, reading payload values from a ``map<dotted path, text>`` of extracted fields."""
    return F.coalesce(
        F.forall(
            criteria,
            lambda c: F.coalesce(F.array_contains(c["allowed"], F.element_at(fields, c["key"])), F.lit(False)),
        ),
        F.lit(False),
    )


def extract_fields(variant: Column | str, paths: list[str]) -> Column:
    """A ``map<dotted path, text>`` holding the payload values at the given paths (NULL values included)."""
    if not paths:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(p) for p in paths])
    values = F.array(*[path_text(variant, p) for p in paths])
    return F.map_from_arrays(keys, values)
