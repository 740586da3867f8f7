"""Reports on contracts and organisations: against plain SQL, and on small made-up rows."""

from __future__ import annotations

from datetime import date

import pytest

from enrichkit.operators.components import connected_components
from enrichkit.plans import book_sql, contracts, organizations, queries, refresh
from enrichkit.plans.party import PartyInputs
from enrichkit.plans.schema import ROLES, table_ddl

from .conftest import assert_same, duck, table_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (queries.contracts_in_force, book_sql.CONTRACTS_IN_FORCE_SQL),
    (queries.reference_repairs, book_sql.REFERENCE_REPAIRS_SQL),
    (queries.organization_history, book_sql.ORGANIZATION_HISTORY_SQL),
    (queries.party_relationships, book_sql.PARTY_RELATIONSHIPS_SQL),
])
def test_as_the_sql_states(spark, tables, query, sql):
    assert_same(query(spark, table_dir(tables)), duck(table_dir(tables)), sql)


def inputs_of(spark, **rows) -> PartyInputs:
    """Inputs with the given made-up rows (dicts); tables that are not named are empty."""
    return PartyInputs(**{role: spark.createDataFrame(
        [tuple(row.get(c.split()[0]) for c in table_ddl(role).split(", ")) for row in rows.get(role, [])], table_ddl(role)
    ) for role in ROLES})


def org(org_id, name=None, tax_id=None, **more):
    return {"org_class": "1", "org_id": org_id, "org_name": name, "tax_id": tax_id, **more}


def test_one_master_per_company(spark):
    rows = [
        org("1", "Café Zoë", "12-3"), org("2", "Other", "1 23"), org("2", "Other", "77"), org("3", "Third", "77 "),
        org("4", "Cafe Zoe"), org("5", " CAFÉ zoe!"), org("6", "null", "NULL"), org("7", "NULL", "-"), org("8"),
    ]
    found = organizations.master_party_ids(inputs_of(spark, organization=rows + rows[:2]).organization).collect()
    masters = {r.org_id: (r.master_id, r.party_count) for r in found}
    assert len(found) == 8
    assert masters == {
        "1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2), "6": ("6", 1), "7": ("7", 1), "8": ("8", 1),
    }


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("(id * 7) % 41 as a", "((id + 1) * 7) % 41 as b").union(spark.sql("select 100L, 99L"))
    assert {(r.id, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_renewals_due(spark):
    def contract(key, end, reference=None):
        return {"contract_class": "9", "contract_id": key, "end_date": end, "status_code": "S", "reference_number": reference}

    def role(org_id, key):
        return {"org_class": "1", "org_id": org_id, "role_code": "R", "contract_class": "9", "contract_id": key}

    inputs = inputs_of(
        spark,
        contract_stub=[contract("1", "2021-06-01", "G:A"), contract("1", "2021-06-01", "G:A"), contract("2", "2021-08-30"),
                       contract("3", "2021-08-31"), contract("4", "2021-05-31"), contract("5", "NULL"), contract("6", "2021-06-31")],
        party_role=[role("1", "1"), role("2", "1"), role("1", "1"), role("1", "3")],
        organization=[org("1", "Old", last_updated="2020-01-01"), org("1", "New", last_updated="2021-01-01"), org("1", "Undated")],
        point_of_contact=[{"org_class": "1", "org_id": "2", "contact_name": "Ann", "valid_from": "2021-01-01", "valid_to": "NULL"},
                          {"org_class": "1", "org_id": "1", "contact_name": "Bob", "valid_from": "2021-07-01", "valid_to": None}],
        group_lookup=[{"group_no": " G", "account_no": "A ", "account_manager": m} for m in ("Zed", "Amy", "Zed", None)],
    )
    rows = sorted(
        (r.contract_id, r.end_date, r.org_id or "", r.org_name, r.contact_name, r.account_managers)
        for r in contracts.renewals_due(inputs).collect()
    )
    assert rows == [
        ("1", date(2021, 6, 1), "1", "New", None, ["Amy", "Zed"]),
        ("1", date(2021, 6, 1), "2", None, "Ann", ["Amy", "Zed"]),
        ("2", date(2021, 8, 30), "", None, None, []),
    ]
    assert contracts.renewals_due(inputs, "now").count() == 0


def test_record_changes(spark):
    new = PartyInputs.read_parquet(spark, table_dir("sf0.001"))
    assert refresh.record_changes(new, new).isEmpty()
    old = new.with_tables(organization=new.organization.where("last_updated < '2022-01-01'"))
    changes = {r.record: r.copies_now - r.copies_before for r in refresh.record_changes(old, new).collect()}
    assert changes

    def copies(inputs):
        return {r.record: r["count"] for r in refresh.party.records(inputs).groupBy("record").count().collect()}

    before, now = copies(old), copies(new)
    assert changes == {r: now.get(r, 0) - before.get(r, 0) for r in before | now if now.get(r, 0) != before.get(r, 0)}
