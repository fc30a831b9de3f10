"""JSON extraction with declared read schemas.

Stored API records are JSON text.  They are parsed with ``from_json`` and a
schema that names only the fields a job reads, so the parser skips the rest of
each document.  Fields whose shape varies by record (a title that may be a
string, an array, a number or null) are read as ``VARIANT`` and reduced with
the functions below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title and publisher of a Crossref journal record.  A non-string value is kept
# as its JSON text; JSON null and absence give NULL.
CROSSREF_SCHEMA = "struct<message:struct<title:string,publisher:string>>"

# Nodes of a registry JSON-LD record.  Each is read on its own terms, so one
# that is no object does not hide the others.
REGISTRY_SCHEMA = "struct<`@graph`:array<variant>>"

# One page of the journal catalog API.  ``id`` is read as text, so a JSON
# number 10 becomes '10'.
CATALOG_RECORD = "struct<id:string,issn_l:string,issns:array<string>>"
CATALOG_PAGE_SCHEMA = (f"struct<pagination:struct<page:bigint,pages:bigint>,"
                       f"results:array<{CATALOG_RECORD}>>")

# A text that holds one flat JSON array and nothing else.
_ONE_ARRAY = r'^\s*\[(?:[^"\[\]]|"(?:[^"\\]|\\.)*+")*+\]\s*\z'

# Registry node ids name an ISSN as this prefix followed by the ISSN.
REGISTRY_ISSN_PREFIX = "resource/ISSN/"


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_json_text(text, schema: str, strict: bool = False) -> Column:
    """Parse JSON text with ``schema``; ``strict`` fails the job on bad JSON."""
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(_c(text), schema, options)


def json_strings(text) -> Column:
    """The elements of a flat JSON array as text; NULL for NULL.

    Any other text and an array with a null element fail the job.
    """
    t = _c(text)
    items = F.parse_json(t).cast("array<string>")
    whole = t.isNull() | (t.rlike(_ONE_ARRAY) & ~F.exists(items, lambda i: i.isNull()))
    return F.when(whole, items).otherwise(F.raise_error(F.concat(F.lit("not a JSON array of texts: "), t)))


def json_child(doc, path: str) -> Column:
    """A field of a VARIANT as VARIANT (NULL when missing)."""
    return F.try_variant_get(_c(doc), path, "variant")


def json_text(doc, path: str) -> Column:
    """A field of a VARIANT as decoded text; JSON null gives NULL."""
    return F.try_variant_get(_c(doc), path, "string")


def json_is_array(value) -> Column:
    return F.schema_of_variant(_c(value)).startswith("ARRAY")


def one_json_value(text) -> Column:
    """Text that holds exactly one JSON value, as VARIANT; NULL for any other text.

    The parser stops after the first value, whatever follows it.  What follows
    cannot close both an array and an object, so the text is read inside each.
    Objects that repeat a name, numbers of over 1000 digits and very deep
    nesting give NULL as well.
    """
    t = _c(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("\n]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"a":'), t, F.lit("\n}")))
    alone = in_object.isNotNull() & (F.size(F.try_variant_get(in_array, "$", "array<variant>")) == 1)
    return F.when(alone, F.try_variant_get(in_array, "$[0]", "variant"))


def is_json_object(value) -> Column:
    return F.coalesce(F.schema_of_variant(_c(value)).startswith("OBJECT"), F.lit(False))


def to_json_text(value) -> Column:
    return F.to_json(_c(value))


def first_or_scalar(value) -> Column:
    """Reduce a title field that may be an array or a scalar to text.

    An array gives its first element decoded (NULL for ``[]`` or a null first
    element).  Anything else gives its JSON text with leading and trailing
    double quotes removed and escapes kept, so JSON null gives ``null`` and
    ``"say \\"hi\\""`` gives ``say \\"hi\\``.  An absent field gives NULL.
    """
    v = _c(value)
    return (F.when(json_is_array(v), F.try_variant_get(v, "$[0]", "string"))
             .otherwise(F.btrim(F.to_json(v), F.lit('"'))))


def crossref_fields(doc) -> Column:
    return parse_json_text(doc, CROSSREF_SCHEMA)


def registry_nodes(doc) -> Column:
    """The @graph array of a registry record (NULL when absent or not an array)."""
    return parse_json_text(doc, REGISTRY_SCHEMA)["@graph"]
