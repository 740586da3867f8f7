"""The master party job: organisations, contracts and contacts to party records.

Stages, each a function of conformed input tables:

``party_contracts``   organisations with their contract roles, contracts and
                      decoded status, party type and role labels;
``current_contacts``  one contact name per organisation (the greatest name);
``party_records``     party contract rows that carry a reference number, with
                      the contact, party key, group and account derived;
``prepared_lookup``   group lookup rows with trimmed keys and the attributes
                      of any active master organisation of the same name;
``lookup_exact``      records with group attributes looked up exactly;
``master_fields``     matched records plus the group-only fallback of rejects;
``records``           the 18 master fields joined into one delimited text.

Two profiles are supported.  ``as_written`` reproduces the legacy job:
contacts count as current only when their start bound is the text ``NULL``,
the fallback repeats rejects once per lookup row of their group without
enriching them, and records skip NULL fields.  ``corrected`` tests the real
validity interval at ``as_of``, fills rejects once from the group's
representative lookup row, and writes every field position.

Scale: the organisation key and the group number are heavily skewed (one
association holds a large share of all roles, contacts and contract
references).  Their hot values are found up front from the base tables with
bounded heavy-hitter counts and the joins on those keys are salted; the code
table is broadcast after a size check; every other join is a shuffle join
whose sides are both exchanges, so adaptive execution can split skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.columns import composite_key, split_prefix, split_suffix, to_delimited, trim_spaces
from enrichkit.operators import lookup as lk
from enrichkit.operators.joins import WIDTH, attach, attach_trimmed, decode, per_kind_heavy_keys, salted_join
from enrichkit.operators.rows import group_max, key_guard, require_not_null, valid_at
from enrichkit.operators.shape import MissingColumnError, add_placeholders, resolve_column, split_once
from enrichkit.plans.schema import (
    CONTRACT_KEY,
    DECODED_CODES,
    DEFAULT_AS_OF,
    LOOKUP_ATTRIBUTES,
    LOOKUP_KEY,
    MASTER_FIELDS,
    OPTIONAL_COLUMNS,
    ORG_KEY,
    PARTY_CONTRACT_COLUMNS,
    PARTY_RECORD_COLUMNS,
    PLACEHOLDERS,
    PREPARED_LOOKUP_COLUMNS,
    REPRESENTATIVE_ORDER,
    ROLES,
    header_mapping,
)
from enrichkit.session import DEFAULT_SKEW, SkewSettings

AS_WRITTEN = lk.AS_WRITTEN
CORRECTED = lk.CORRECTED

# What tells the contract roles of an organisation apart.
_LINK_COLUMNS = ("role_code", "status_code", *LOOKUP_KEY, "start_date", "end_date")


def conform_role(df: DataFrame, role: str) -> DataFrame:
    """Map one extract's headers to working names; optional columns may be absent."""
    mapping = header_mapping(role)
    optional = set(OPTIONAL_COLUMNS.get(role, ()))
    cols = []
    for name, sources in mapping.items():
        try:
            cols.append(F.col(resolve_column(df, sources, role)).cast("string").alias(name))
        except MissingColumnError:
            if name not in optional:
                raise
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


@dataclass(frozen=True)
class PartyInputs:
    """The seven conformed input tables of the job."""

    organization: DataFrame
    party_role: DataFrame
    contract_stub: DataFrame
    domain_code: DataFrame
    point_of_contact: DataFrame
    group_lookup: DataFrame
    master_org: DataFrame

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> PartyInputs:
        """Conform raw tables keyed by role name (see ``ROLES``)."""
        missing = [r for r in ROLES if r not in tables]
        if missing:
            raise ValueError(f"missing input tables: {missing}")
        return cls(**{role: conform_role(tables[role], role) for role in ROLES})

    @classmethod
    def read_parquet(cls, spark: SparkSession, folder: str) -> PartyInputs:
        """Read ``folder/<role>.parquet`` for every role (stored under working names)."""
        return _StoredInputs(read_tables(spark, folder))

    def with_tables(self, **tables: DataFrame) -> PartyInputs:
        """The same inputs with some tables replaced."""
        return PartyInputs(**{role: tables[role] if role in tables else getattr(self, role) for role in ROLES})


class _StoredInputs(PartyInputs):
    """Input tables that are opened and conformed when a job first uses them."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        object.__setattr__(self, "_tables", tables)

    def __getattr__(self, role: str) -> DataFrame:
        if role not in ROLES:
            raise AttributeError(role)
        object.__setattr__(self, role, conform_role(self._tables[role], role))
        return self.__dict__[role]


class TableFolder(Mapping[str, DataFrame]):
    """The tables stored as ``folder/<role>.parquet``; reading a table's schema takes a job, so each waits for its use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._opened = spark, folder.rstrip("/"), {}

    def __getitem__(self, role: str) -> DataFrame:
        if role not in ROLES:
            raise KeyError(role)
        if role not in self._opened:
            self._opened[role] = self._spark.read.parquet(f"{self._folder}/{role}.parquet")
        return self._opened[role]

    def __iter__(self) -> Iterator[str]:
        return iter(ROLES)

    def __len__(self) -> int:
        return len(ROLES)


def read_tables(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """The seven tables stored as ``folder/<role>.parquet``, with the columns that the files have."""
    return TableFolder(spark, folder)


@dataclass(frozen=True)
class HotKeys:
    """Bounded tables of hot organisation keys, group numbers and (group, account) pairs."""

    org: DataFrame | None
    group: DataFrame | None
    pair: DataFrame | None = None

    @classmethod
    def detect(cls, inputs: PartyInputs, skew: SkewSettings = DEFAULT_SKEW) -> HotKeys:
        """Heavy hitters of the role table's organisation key and of contract references.

        One job counts all three key kinds together (on a sample, see
        :class:`~enrichkit.session.SkewSettings`) and keeps at most
        ``skew.max_keys`` keys per kind; the result is kept as local tables.
        """
        refs = inputs.contract_stub.select(
            split_prefix("reference_number").alias("a"), split_suffix("reference_number").alias("b")
        )
        tagged = (
            inputs.party_role.select(F.lit("org").alias("kind"), F.col("org_class").alias("a"), F.col("org_id").alias("b"))
            .unionByName(refs.select(F.lit("group").alias("kind"), "a", F.lit("").alias("b")))
            .unionByName(refs.select(F.lit("pair").alias("kind"), "a", "b"))
        )
        found = per_kind_heavy_keys(tagged, "kind", ["a", "b"], skew)
        spark = inputs.party_role.sparkSession

        def table(kind: str, names: list[str]) -> DataFrame | None:
            rows = [(*(r["a"], r["b"])[: len(names)], r[WIDTH]) for r in found if r["kind"] == kind]
            if not rows:
                return None
            return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + f", {WIDTH} int")

        return cls(
            org=table("org", list(ORG_KEY)),
            group=table("group", ["group_no"]),
            pair=table("pair", list(LOOKUP_KEY)),
        )

    @classmethod
    def none(cls) -> HotKeys:
        return cls(org=None, group=None, pair=None)


def _hot(inputs: PartyInputs, hot: HotKeys | None, skew: SkewSettings) -> HotKeys:
    return HotKeys.detect(inputs, skew) if hot is None else hot


# --- contacts ---------------------------------------------------------------


def current_contacts(
    contacts: DataFrame, profile: str = AS_WRITTEN, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """One contact name per organisation key from the contacts counted as current.

    Both profiles keep contacts whose class sorts after ``'0'`` as text.
    ``as_written`` then keeps rows whose ``valid_from`` is exactly the text
    ``NULL`` (the legacy job compares the bounds' column *names*, so only
    that start survives); ``corrected`` keeps rows whose validity interval
    contains ``as_of``.  The name is the greatest non-NULL name in binary order.
    """
    lk.check_profile(profile)
    guarded = key_guard(contacts, "org_class")
    if profile == AS_WRITTEN:
        current = guarded.where(F.col("valid_from") == F.lit("NULL"))
    else:
        current = valid_at(guarded, "valid_from", "valid_to", as_of)
    return group_max(current.select(*ORG_KEY, "contact_name"), list(ORG_KEY), "contact_name")


# --- organisations, roles and contracts --------------------------------------


def party_contracts(
    inputs: PartyInputs, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Organisations with their roles, contracts and three decoded labels.

    Left joins throughout: an organisation without roles, or a role without a
    contract, stays once with NULLs.  The role table is the side that holds the
    hot organisation keys, so the first join is a skew-safe :func:`attach`.
    """
    hot = _hot(inputs, hot, skew)
    org = inputs.organization.select("org_class", "org_id", "org_name", "tax_id", "last_updated", "party_type_code")
    roles = inputs.party_role.select(*ORG_KEY, "role_code", *CONTRACT_KEY)
    contracts = inputs.contract_stub.select(
        *CONTRACT_KEY, "start_date", "end_date", "status_code", "reference_number"
    )
    with_roles = attach(org, roles, list(ORG_KEY), hot.org, skew)
    with_contracts = salted_join(with_roles, contracts, list(CONTRACT_KEY), "left", None, skew)
    decoded = decode(with_contracts, inputs.domain_code, DECODED_CODES, skew=skew)
    return decoded.select(*PARTY_CONTRACT_COLUMNS)


def party_records(
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Party contract rows with a reference number, contact and derived keys.

    Equal to ``party_contracts`` filtered on a non-NULL reference number, which
    turns its left joins into inner joins; the plan therefore filters the
    contracts first and joins inward: roles to contracts, then to the
    organisations (with their current contact attached, one row per key) on
    the salted organisation key.
    """
    hot = _hot(inputs, hot, skew)
    return records_for_roles(inputs.party_role, inputs, profile, as_of, hot.org, skew)


def records_for_roles(
    roles: DataFrame,
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot_org: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """The party records that the given role rows yield (each row on its own).

    ``roles`` may be a streaming DataFrame: every other input is read as a
    static table, so each arriving role row is joined to the contracts, the
    organisations with their contacts and the code table.
    """
    linked = role_contracts(roles, inputs)
    return with_organizations(linked, inputs, profile, as_of, hot_org, skew).select(*PARTY_RECORD_COLUMNS)


def role_contracts(roles: DataFrame, inputs: PartyInputs) -> DataFrame:
    """The given role rows with their contracts that carry a reference number, split into group and account."""
    contracts = require_not_null(inputs.contract_stub, "reference_number").select(
        *CONTRACT_KEY, "start_date", "end_date", "status_code", "reference_number"
    )
    joined = roles.select(*ORG_KEY, "role_code", *CONTRACT_KEY).join(contracts, list(CONTRACT_KEY), "inner")
    return split_once(joined, "reference_number", LOOKUP_KEY).drop("reference_number", *CONTRACT_KEY)


def with_organizations(
    linked: DataFrame,
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot_org: DataFrame | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Rows of :func:`role_contracts` with their organisations, contacts, labels and party keys.

    An organisation key may occur in many organisation rows, each of which yields a row
    for every role of the key, so no shuffle should follow this step.
    """
    org = inputs.organization.select("org_class", "org_id", "org_name", "tax_id", "last_updated", "party_type_code")
    contacts = current_contacts(inputs.point_of_contact, profile, as_of)
    org_contacts = org.join(contacts, list(ORG_KEY), "left")
    joined = salted_join(linked, org_contacts, list(ORG_KEY), "inner", hot_org, skew, _LINK_COLUMNS)
    decoded = decode(joined, inputs.domain_code, DECODED_CODES, skew=skew)
    keyed = decoded.select(
        "*", composite_key("org_class", "org_id").alias("party_key"), F.col("org_name").alias("account_name")
    )
    return add_placeholders(keyed, PLACEHOLDERS)


# --- group lookup --------------------------------------------------------------


def prepared_lookup(inputs: PartyInputs) -> DataFrame:
    """Group lookup rows with trimmed keys and their active masters' attributes.

    The master must have the same name after trimming spaces and a status of
    exactly ``ACTIVE``; the status test is part of the join condition, so a
    lookup row without such a master stays once with NULL master columns.
    """
    lookup = inputs.group_lookup
    joined = attach_trimmed(
        lookup, inputs.master_org, "org_code", "master_name", where=F.col("master_status") == F.lit("ACTIVE")
    )
    return joined.select(
        trim_spaces("group_no").alias("group_no"),
        trim_spaces("account_no").alias("account_no"),
        *[c for c in PREPARED_LOOKUP_COLUMNS if c not in LOOKUP_KEY],
    )


def lookup_exact(
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    prepared: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Party records with the five group attributes looked up on (group, account).

    ``carry`` names extra party-record columns (such as the organisation key)
    to keep after the 18 master fields.
    """
    hot = _hot(inputs, hot, skew)
    records = party_records(inputs, profile, as_of, hot, skew)
    prepared = prepared_lookup(inputs) if prepared is None else prepared
    spread = [c for c in MASTER_FIELDS if c in records.columns and c not in LOOKUP_KEY + PLACEHOLDERS]
    looked_up = lk.lookup_exact(records, prepared, list(LOOKUP_KEY), list(LOOKUP_ATTRIBUTES), hot.pair, skew, spread)
    return looked_up.select(*MASTER_FIELDS, *carry)


def lookup_matched(inputs: PartyInputs, **kw) -> DataFrame:
    """Looked-up records whose group name was found."""
    return lk.matched(lookup_exact(inputs, **kw), "group_name")


def lookup_rejects(inputs: PartyInputs, **kw) -> DataFrame:
    """Looked-up records without a group name, including hits on unnamed rows."""
    return lk.rejects(lookup_exact(inputs, **kw), "group_name")


def lookup_fallback(
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
) -> DataFrame:
    """Rejected records retried on the group number alone (see ``operators.lookup``).

    In the ``corrected`` profile only the fallback changes; the rejects are
    those of the ``as_written`` contacts unless ``as_of`` contacts are asked
    for through :func:`master_fields`.
    """
    hot = _hot(inputs, hot, skew)
    prepared = prepared_lookup(inputs)
    rejected = lk.rejects(lookup_exact(inputs, AS_WRITTEN, as_of, hot, skew, prepared), "group_name")
    return lk.fallback(
        rejected, prepared, "group_no", LOOKUP_ATTRIBUTES, REPRESENTATIVE_ORDER, profile, hot.group, skew
    ).select(*MASTER_FIELDS)


def resolved_references(
    inputs: PartyInputs, profile: str = AS_WRITTEN, hot: HotKeys | None = None, skew: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """What each distinct contract reference finds in the group lookup, fallback included.

    One row per reference (group and account) and lookup row found, with the group
    attributes and the number of ``copies`` that a record with this reference yields.
    References whose group is unknown are absent.
    """
    prepared = prepared_lookup(inputs)
    contracts = require_not_null(inputs.contract_stub, "reference_number").select("reference_number")
    references = split_once(contracts, "reference_number", LOOKUP_KEY).select(*LOOKUP_KEY).distinct()
    looked_up = lk.lookup_exact(references, prepared, list(LOOKUP_KEY), list(LOOKUP_ATTRIBUTES), None, skew)
    return lk.with_fallback(
        looked_up, prepared, "group_no", "group_name", LOOKUP_ATTRIBUTES, REPRESENTATIVE_ORDER, profile,
        hot.group if hot else None, skew, counted=True,
    )


def master_fields(
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    carry: tuple[str, ...] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
    counted: bool = False,
) -> DataFrame:
    """The 18 master party fields: matched records plus the fallback rows.

    The lookup and its fallback depend on a record's reference alone, so they are done
    once per distinct reference (see :func:`resolved_references`).  Contract roles are
    joined to the outcome while they are narrow, and to their organisations last: the
    wide records, which repeated organisation keys multiply, are not shuffled.
    ``carry`` keeps extra party-record columns, as in :func:`lookup_exact`.  ``store``
    may write the records and return them as read back: they hold the result of all
    the joins, before the fallback repeats rows.  ``counted`` leaves rejected
    records unrepeated and adds their number of ``copies``, for reports that count.
    """
    hot = _hot(inputs, hot, skew)
    found = resolved_references(inputs, profile, hot, skew).select(*LOOKUP_KEY, *LOOKUP_ATTRIBUTES, lk.COPIES)
    spread = (*ORG_KEY, *[c for c in _LINK_COLUMNS if c not in LOOKUP_KEY])
    linked = salted_join(role_contracts(inputs.party_role, inputs), found, list(LOOKUP_KEY), "inner", hot.pair, skew, spread)
    records = with_organizations(linked, inputs, profile, as_of, hot.org, skew)
    fields = records.select(*MASTER_FIELDS, *carry, lk.COPIES)
    if store:
        fields = store(fields)
    return fields if counted else lk.repeated(fields)


def to_records(fields: DataFrame, profile: str = AS_WRITTEN) -> DataFrame:
    """Join the 18 fields with ``|``: skipping NULLs (as written) or as ``''`` (corrected).

    The ``copies`` of counted fields are kept.
    """
    lk.check_profile(profile)
    record = to_delimited(MASTER_FIELDS, "|", keep_positions=profile == CORRECTED).alias("record")
    return fields.select(record, *[c for c in fields.columns if c == lk.COPIES])


def records(
    inputs: PartyInputs,
    profile: str = AS_WRITTEN,
    as_of: str = DEFAULT_AS_OF,
    hot: HotKeys | None = None,
    skew: SkewSettings = DEFAULT_SKEW,
    counted: bool = False,
) -> DataFrame:
    """Master party records, one ``record`` text column (with ``copies`` if ``counted``)."""
    return to_records(master_fields(inputs, profile, as_of, hot, skew, counted=counted), profile)
