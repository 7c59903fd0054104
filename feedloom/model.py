"""Data model: the nested event schema and the eight target tables.

The feed is a stream of event documents from a code-hosting service. Each
document has an envelope (id, type, actor, repo, public, created_at) and a
payload that may hold an issue snapshot and a comment. The target is a
relational schema of eight tables; :data:`TABLES` lists them in load order
(parents before children), with the keys, required columns, value limits and
foreign keys that the checks in :mod:`feedloom.plans.checks` enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("site_admin", T.BooleanType()),
    ]
)

LABEL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

ISSUE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("locked", T.BooleanType()),
        T.StructField("comments", T.LongType()),
        T.StructField("user", USER),
        T.StructField("labels", T.ArrayType(LABEL)),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("closed_at", T.StringType()),
    ]
)

COMMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", USER),
        T.StructField("body", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

# The event document as read from JSON. The event id is a string in the
# documents (sometimes not numeric), so it is parsed after reading.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("actor", USER),
        T.StructField(
            "repo",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("action", T.StringType()),
                    T.StructField("issue", ISSUE),
                    T.StructField("comment", COMMENT),
                ]
            ),
        ),
    ]
)

# The delivered feed: the event document plus its arrival time.
FEED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])


@dataclass(frozen=True)
class Col:
    """One column of a target table.

    ``limit`` names the storage type that bounds its values: ``("varchar", n)``
    for at most n code points, ``("text",)`` for at most 65,535 UTF-8 bytes,
    ``("int",)`` for a signed 32-bit value, ``("unsigned",)`` for no negatives
    and ``("timestamp",)`` for 1970-01-01 00:00:01 to 2038-01-19 03:14:07 UTC.
    """

    name: str
    built: T.DataType
    target: T.DataType
    required: bool = False
    limit: tuple = ()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    step: int
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return (self.primary_key,) + self.unique


_L, _S, _B, _TS, _I = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.IntegerType()
TEXT = ("text",)
TS = ("timestamp",)

USERS = TableSpec(
    "users",
    1,
    (
        Col("user_id", _L, _L, required=True),
        Col("login", _S, _S, required=True, limit=("varchar", 100)),
        Col("avatar_url", _S, _S, limit=TEXT),
        Col("url", _S, _S, limit=TEXT),
        Col("html_url", _S, _S, limit=TEXT),
        Col("type", _S, _S, limit=("varchar", 50)),
        Col("site_admin", _B, _B),
    ),
    ("user_id",),
)

REPOSITORIES = TableSpec(
    "repositories",
    2,
    (
        Col("repo_id", _L, _L, required=True),
        Col("name", _S, _S, required=True, limit=("varchar", 255)),
        Col("url", _S, _S, limit=TEXT),
    ),
    ("repo_id",),
)

LABELS = TableSpec(
    "labels",
    3,
    (
        Col("label_id", _L, _L, required=True),
        Col("name", _S, _S, required=True, limit=("varchar", 100)),
        Col("color", _S, _S, limit=("varchar", 20)),
        Col("url", _S, _S, limit=TEXT),
    ),
    ("label_id",),
    unique=(("name",),),
)

ISSUES = TableSpec(
    "issues",
    4,
    (
        Col("issue_id", _L, _L, required=True),
        Col("repo_id", _L, _L),
        Col("user_id", _L, _L),
        Col("number", _L, _I, limit=("int",)),
        Col("title", _S, _S, limit=TEXT),
        Col("state", _S, _S, limit=("varchar", 20)),
        Col("locked", _B, _B),
        Col("comments_count", _L, _I, limit=("int",)),
        Col("created_at", _TS, _TS, limit=TS),
        Col("updated_at", _TS, _TS, limit=TS),
        Col("closed_at", _TS, _TS, limit=TS),
        Col("body", _S, _S, limit=TEXT),
    ),
    ("issue_id",),
    foreign_keys=(
        ForeignKey("repo_id", "repositories", "repo_id"),
        ForeignKey("user_id", "users", "user_id"),
    ),
)

ISSUE_LABELS = TableSpec(
    "issue_labels",
    5,
    (
        Col("issue_id", _L, _L, required=True),
        Col("label_id", _L, _L, required=True, limit=("unsigned",)),
    ),
    ("issue_id", "label_id"),
    foreign_keys=(
        ForeignKey("issue_id", "issues", "issue_id"),
        ForeignKey("label_id", "labels", "label_id"),
    ),
)

COMMENTS = TableSpec(
    "comments",
    6,
    (
        Col("comment_id", _L, _L, required=True),
        Col("issue_id", _L, _L),
        Col("user_id", _L, _L),
        Col("url", _S, _S, limit=TEXT),
        Col("html_url", _S, _S, limit=TEXT),
        Col("created_at", _TS, _TS, limit=TS),
        Col("updated_at", _TS, _TS, limit=TS),
        Col("body", _S, _S, limit=TEXT),
    ),
    ("comment_id",),
    foreign_keys=(
        ForeignKey("issue_id", "issues", "issue_id"),
        ForeignKey("user_id", "users", "user_id"),
    ),
)

EVENTS = TableSpec(
    "events",
    7,
    (
        Col("event_id", _L, _L, required=True),
        Col("event_type", _S, _S, limit=("varchar", 50)),
        Col("public", _B, _B),
        Col("created_at", _TS, _TS, limit=TS),
        Col("actor_id", _L, _L),
        Col("repo_id", _L, _L),
    ),
    ("event_id",),
    foreign_keys=(
        ForeignKey("actor_id", "users", "user_id"),
        ForeignKey("repo_id", "repositories", "repo_id"),
    ),
)

PAYLOADS = TableSpec(
    "payloads",
    8,
    (
        Col("event_id", _L, _L, required=True),
        Col("action", _S, _S, limit=("varchar", 50)),
        Col("issue_id", _L, _L),
        Col("comment_id", _L, _L),
    ),
    ("event_id",),
    foreign_keys=(
        ForeignKey("event_id", "events", "event_id"),
        ForeignKey("issue_id", "issues", "issue_id"),
        ForeignKey("comment_id", "comments", "comment_id"),
    ),
)

# Load order: every parent comes before its children.
TABLES: tuple[TableSpec, ...] = (
    USERS,
    REPOSITORIES,
    LABELS,
    ISSUES,
    ISSUE_LABELS,
    COMMENTS,
    EVENTS,
    PAYLOADS,
)
SPECS: dict[str, TableSpec] = {t.name: t for t in TABLES}
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)


def built_schema(spec: TableSpec) -> T.StructType:
    """Schema of a table as the builders produce it (wide integer types)."""
    return T.StructType([T.StructField(c.name, c.built) for c in spec.columns])


def target_schema(spec: TableSpec) -> T.StructType:
    """Schema of a table as the target declares it."""
    return T.StructType([T.StructField(c.name, c.target) for c in spec.columns])


# Document collections: required fields and the JSON type of every field.
# "long" is an integer within 64 bits, "int" within 32 bits, "bool" a JSON
# boolean, "date" a string holding an ISO-8601 instant, "string" JSON text.
DOC_FIELD_TYPES: dict[str, str] = {
    "user_id": "long",
    "repo_id": "long",
    "issue_id": "long",
    "label_id": "long",
    "comment_id": "long",
    "actor_id": "long",
    "event_id": "string",
    "number": "int",
    "comments_count": "int",
    "site_admin": "bool",
    "public": "bool",
    "locked": "bool",
    "created_at": "date",
    "updated_at": "date",
    "closed_at": "date",
}

# (field, required) per collection, in declared order.
COLLECTIONS: dict[str, tuple[tuple[str, bool], ...]] = {
    "users": (
        ("user_id", True),
        ("login", True),
        ("avatar_url", False),
        ("url", False),
        ("html_url", False),
        ("type", False),
        ("site_admin", False),
    ),
    "repositories": (("repo_id", True), ("name", True), ("url", False)),
    "events": (
        ("event_id", True),
        ("actor_id", True),
        ("repo_id", True),
        ("event_type", False),
        ("public", False),
        ("created_at", False),
    ),
    "issues": (
        ("issue_id", True),
        ("repo_id", True),
        ("user_id", True),
        ("number", False),
        ("title", False),
        ("state", False),
        ("locked", False),
        ("comments_count", False),
        ("created_at", False),
        ("updated_at", False),
        ("closed_at", False),
        ("body", False),
    ),
    "labels": (("name", True), ("label_id", False), ("color", False), ("url", False)),
    "issue_labels": (("issue_id", True), ("label_id", True)),
    "comments": (
        ("comment_id", True),
        ("issue_id", True),
        ("user_id", True),
        ("url", False),
        ("html_url", False),
        ("created_at", False),
        ("updated_at", False),
        ("body", False),
    ),
    "payloads": (("event_id", True), ("action", False)),
}

# Fields where an explicit JSON null is allowed.
NULLABLE_DOC_FIELDS = frozenset({"closed_at"})
