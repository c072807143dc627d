"""Test record linkage on synthetic patients and evaluate match scores against held-out ground truth."""

import random
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql.functions import spark_partition_id

from carefold.defaults import CUT_OFF
from carefold.definitions import build_sql_statement
from carefold.linkage import identity, movement, queries
from carefold.linkage.scoring import match_scores
from tests.support import day, rows_of, run_sql


def add_phone(clinics, person_id, phone, source_db="north"):
    clinics.add(
        "person_attribute",
        source_db=source_db,
        person_id=person_id,
        person_attribute_type_id=9,
        value=phone,
    )


def add_card(clinics, person_id, identifier, source_db="north"):
    key = {"patient_identifier_id": next(clinics.ids), "source_db": source_db}
    clinics.add(
        "patient_identifier", **key, patient_id=person_id, identifier=identifier
    )


def test_links_are_transitive_across_key_types_but_require_same_birthdate(clinics):
    clinics.person(1, "south", uuid="north-2")
    for person_id in range(2, 9):
        clinics.person(
            person_id, birthdate="2015-06-01" if person_id == 5 else "1990-01-01"
        )
    for person_id, identifier in {
        2: "t11/19",
        3: "T 11-19",
        6: "841234567",
        7: "0000",
        8: "0000",
    }.items():
        add_card(clinics, person_id, identifier)
    for person_id, phone in {
        3: "841234567",
        4: "+258 84 123 4567",
        5: "841234567",
        7: "0" * 9,
        8: "0" * 9,
    }.items():
        add_phone(clinics, person_id, phone)
    masters_df = identity.master_identities(clinics.sources())
    assert rows_of(
        masters_df, "person_id", "master_db", "master_id", "cluster_size"
    ) == [
        *((person, "north", 2, 4) for person in range(1, 5)),
        *((person, "north", person, 1) for person in range(5, 9)),
    ]


def test_silent_transfer_uses_first_subsequent_pickup_at_another_facility(clinics):
    clinics.site("annex", 1, facility="north")
    for source_db in ("north", "annex", "south"):
        clinics.person(1, source_db, uuid="one person")
    clinics.pickup(1, "2021-02-01", "2021-03-01")
    clinics.pickup(1, "2021-02-10", None, "annex")
    for pickup_date in ("2021-01-31", "2021-03-15", "2021-04-15"):
        clinics.pickup(1, pickup_date, None, "south")
    src = clinics.sources()
    assert rows_of(
        movement.silent_transfers(src, identity.linked_records(src), CUT_OFF)
    ) == [("north", 1, day("2021-03-01"), "south", 1, day("2021-03-15"))]


def test_pairs_from_skewed_name_block_are_spread_across_partitions(spark, clinics):
    for person_id in range(300):
        clinics.person(person_id, birthdate="1990-01-01")
        clinics.add(
            "person_name",
            person_name_id=person_id,
            person_id=person_id,
            given_name=b"Sem",
            family_name=b"Nome",
        )
    pairs_df = queries.similar_name_pairs(spark, clinics.folder())
    partition_sizes = rows_of(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 300 * 299 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_match_scores_detect_injected_duplicates_and_distinguish_relatives(clinics):
    rng = random.Random(4)

    def make_word():
        return "".join(rng.choices("abcdefghilmnoprstuvz", k=7))

    def add_patient(source_db, person_id, given, family, born, street, phone, card):
        clinics.person(person_id, source_db, birthdate=born, gender="FM"[person_id % 2])
        person_key = {"source_db": source_db, "person_id": person_id}
        name = {"given_name": given.encode(), "family_name": family.encode()}
        clinics.add("person_name", person_name_id=person_id, **name, **person_key)
        clinics.add(
            "person_address", person_address_id=person_id, address5=street, **person_key
        )
        add_phone(clinics, person_id, phone, source_db)
        add_card(clinics, person_id, card, source_db)

    duplicate_ids = range(0, 600, 4)
    households = [
        {"family": make_word(), "street": make_word(), "phone": f"84{i:07}"}
        for i in range(200)
    ]
    for person_id in range(600):
        birthdate = date(1960, 1, 1) + timedelta(days=rng.randrange(20_000))
        details = {
            **households[person_id // 3],
            "given": make_word(),
            "born": birthdate,
            "card": f"T/{person_id}1",
        }
        add_patient("north", person_id, **details)
        if person_id in duplicate_ids:
            perturbations = {
                "given": details["given"][:-1],
                "born": birthdate + timedelta(days=1),
                "street": make_word(),
                "phone": None,
                "card": f"S/{person_id}1",
            }
            add_patient(
                "south",
                person_id,
                **{**details, **dict(rng.sample(sorted(perturbations.items()), 2))},
            )
    clinics.person(600)

    matches = rows_of(
        match_scores(clinics.sources()).filter("match_probability > 0.5"),
        "id_a",
        "id_b",
    )
    true_positives = [id_a for id_a, id_b in matches if id_a == id_b]
    assert len(true_positives) >= 0.95 * len(duplicate_ids)
    assert len(true_positives) >= 0.98 * len(matches)


def test_match_scores_recover_ground_truth_uuid_links(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    records_by_uuid = {}
    for record in run_sql(folder, build_sql_statement("linkage_records")):
        records_by_uuid.setdefault(record["uuid"], []).append(
            (record["source_db"], record["person_id"])
        )
    true_pairs = [
        records
        for uuid, records in records_by_uuid.items()
        if uuid and len(records) == 2
    ]
    matches = (
        queries.record_match_scores(spark, folder)
        .filter("match_probability > 0.5")
        .collect()
    )
    predicted_pairs = {(row[:2], row[2:4]) for row in matches}
    assert (
        sum(tuple(sorted(records)) in predicted_pairs for records in true_pairs)
        >= 0.9 * len(true_pairs)
        > 50
    )


def test_every_pair_in_a_block_is_scored_once(clinics):
    def add_patient(person_id, given, birthdate):
        clinics.person(person_id, birthdate=birthdate)
        clinics.add(
            "person_name",
            person_name_id=person_id,
            person_id=person_id,
            given_name=given,
            family_name=b"Sitoe",
        )

    for person_id in range(6):
        add_patient(person_id, b"Ana", "1990-01-01")
    for person_id, birthdate in enumerate(
        ["1980-02-02", "1980-05-05", "1980-05-05", "1980-09-09"], 10
    ):
        add_patient(person_id, b"Rui", birthdate)
    expected = [*combinations(range(6), 2), *combinations(range(10, 14), 2)]
    assert rows_of(match_scores(clinics.sources()), "id_a", "id_b") == expected
