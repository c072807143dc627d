"""Small synthetic source tables in which nearly every row is an edge case.

Values are sampled from short lists of boundary values for the business rules, so ties, nulls,
duplicate keys and off-by-one dates are common. IDs collide across all databases.
"""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

# Each database's default location setting; the last two cannot be resolved.
DEFAULT_LOCATIONS = {
    "hospital_quelvora": "hospital sao telmo  ",
    "dolmarife_adultos": "Posto d'Água",
    "dolmarife_infantil": "POSTO D'AGUA",
    "tazimbra": "Vila",
    "007": "Sem nome",
    "Zeta b+c=d": "Ilha",
    "leading_space": " Vila",
    "no_setting": None,
}
LOCATIONS = [
    ("Hospital São Telmo", "loc-1"),
    ("Posto d'Água", "loc/2 %41"),
    ("Vila", None),
    ("Vila", "loc-3"),
    ("vila", "loc-4"),
    ("Sem nome", ""),
    ("Ilha", "0005"),
    (None, "loc-6"),
]
HOME_LOCATION_BY_DB = {
    "hospital_quelvora": 0,
    "dolmarife_adultos": 1,
    "dolmarife_infantil": 1,
    "007": 5,
    "Zeta b+c=d": 6,
}
TEXTS = [
    "",
    " ",
    " a ",
    "Z",
    "ção",
    'say "a", b; c',
    "two\nlines\r\nthree\r",
    "\\N",
    "back\\n\\",
    "#",
    "🙂",
    "￮",
]
NAMES = [
    "João",
    "JOAO",
    "João",
    "Joana",
    "Joan",
    "Ana",
    "Anna",
    "Hanna ",
    "-",
    "",
    "Conceição",
]
BIRTHDATES = [
    date(1900, 1, 1),
    date(1990, 1, 1),
    date(2007, 10, 3),
    date(2007, 10, 5),
    date(2021, 10, 1),
    date(2030, 1, 1),
]
DAYS = [
    date(2018, 8, 31),
    date(2019, 2, 28),
    date(2019, 10, 1),
    date(2020, 2, 29),
    date(2020, 4, 1),
    date(2020, 8, 31),
    date(2021, 4, 1),
    date(2021, 10, 1),
    date(2022, 1, 1),
    date(2022, 3, 1),
    date(2022, 4, 1),
    date(2022, 6, 30),
]
OFFSETS = [
    0,
    0,
    0,
    1,
    -1,
    28,
    29,
    -28,
    -29,
    30,
    45,
    46,
    59,
    60,
    90,
    135,
    136,
    180,
    210,
    211,
    365,
    366,
    367,
]
NUMBERS = [
    0.0,
    -0.0,
    -1.0,
    40.0,
    40.5,
    999.9999996,
    1000.0,
    1e7,
    0.0000005,
    -0.0000004,
    123456.789,
    5000.0,
]
CONCEPTS = {
    18: [5096, 5096, 5096, 1255],
    6: [1410, 1410, 856, 1305, 1190],
    9: [1410, 1255, 5096],
    13: [856, 856, 1305],
    53: [1190, 856, 1410, 1255],
}
NUM_PEOPLE = 30


class _RandomValues(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def voided(self):
        return self.choices([0, 1, None], [92, 5, 3])[0]

    def day(self, base_date=None):
        return (base_date or self.choice(DAYS)) + timedelta(days=self.choice(OFFSETS))

    def time(self, base_date=None):
        time_of_day = timedelta(
            microseconds=self.choice([0, 0, 0, 1, 9_000_000_000, 86_399_999_999])
        )
        return datetime.combine(self.day(base_date), datetime.min.time()) + time_of_day

    def patient(self):
        """Return a skewed patient ID: about a third are patient 1, and some match no person."""
        return 1 if self.random() < 1 / 3 else self.randint(1, NUM_PEOPLE + 1)

    def entry(self):
        date_voided = self.choice([None, None, self.time()])
        return {
            "voided": self.voided(),
            "date_created": self.time(),
            "date_voided": date_voided,
        }


def _add_metadata(add_row, rng, id_offset):
    for position, (name, uuid) in enumerate(LOCATIONS):
        location = {"name": name, "uuid": uuid, "description": rng.pick(TEXTS)}
        add_row(
            "site_metadata", entry_id=position + id_offset, kind="location", **location
        )
    for entry_id, locale in enumerate(["pt", "PT", "pt", "pt_BR", "en", None, "pt"]):
        add_row(
            "site_metadata",
            entry_id=entry_id,
            kind="form",
            name=rng.pick([*TEXTS, "2000/01/01"]),
        )
        concept_name = rng.choice(["Malária", "TB", None])
        add_row(
            "site_metadata",
            entry_id=entry_id,
            kind="concept_name",
            name=concept_name,
            locale=locale,
        )


def _add_people(add_row, rng):
    def generate_encoded_name():
        return rng.maybe(
            rng.choice(NAMES).encode(rng.choice(["utf-8", "latin-1"]), "ignore")
        )

    for person_id in range(1, NUM_PEOPLE + 1):
        flags = {
            flag: rng.voided() if person_id > 1 else 0
            for flag in ("voided", "patient_voided")
        }
        add_row(
            "person",
            person_id=person_id,
            uuid=rng.maybe(f"p{rng.randrange(500)}" if person_id != 2 else ""),
            gender=rng.pick(["F", "M", " m ", "f", "U", ""]),
            birthdate=rng.pick(BIRTHDATES),
            **flags,
        )
    for row_id in range(2 * NUM_PEOPLE):
        person_fields = {"person_id": rng.patient(), "voided": rng.voided()}
        number = rng.randrange(300)
        name_parts = {
            part: generate_encoded_name()
            for part in ("given_name", "middle_name", "family_name")
        }
        add_row("person_name", person_name_id=row_id, **name_parts, **person_fields)
        address_columns = (
            "county_district",
            "address1",
            "address2",
            "address5",
            "address6",
        )
        add_row(
            "person_address",
            person_address_id=row_id,
            **{name: rng.pick(TEXTS) for name in address_columns},
            **person_fields,
        )
        identifier = rng.pick(
            [f"t/{number}", f"T {number}", f"84{number:07}", "00-0", "sem cartão", ""]
        )
        patient_fields = {"patient_id": rng.patient(), "voided": rng.voided()}
        add_row(
            "patient_identifier",
            patient_identifier_id=row_id,
            identifier=identifier,
            **patient_fields,
        )
        phone = rng.pick(
            [
                f"84{number:07}",
                f"+258 84-{number:07} (tia)",
                "000000000",
                "8412",
                "  ",
                "",
                "\t",
            ]
        )
        for _ in range(rng.choice([0, 1, 1, 2])):
            add_row(
                "person_attribute",
                person_attribute_type_id=rng.pick([9, 9, 9, 12]),
                value=phone,
                **person_fields,
            )


def _add_programs(add_row, rng, home_location_id):
    for enrolment_id in range(NUM_PEOPLE):
        add_row(
            "patient_program",
            patient_program_id=enrolment_id,
            uuid=rng.maybe(f"g{enrolment_id}"),
            patient_id=rng.patient(),
            program_id=rng.pick([2] * 6 + [1]),
            location_id=rng.pick([home_location_id] * 9 + [home_location_id + 1]),
            voided=rng.voided(),
            date_enrolled=rng.maybe(rng.time()),
            date_completed=rng.choice([None, rng.time()]),
        )
    for _ in range(3 * NUM_PEOPLE):
        start_date = rng.choice([rng.choice(DAYS), rng.day()])
        state = {
            "patient_program_id": rng.randrange(NUM_PEOPLE + 1),
            "state": rng.pick([6, 6, 7, 8, 9, 9, 10, 29, 99]),
            "start_date": rng.maybe(start_date),
            "end_date": rng.choice([None, rng.day(start_date), rng.day()]),
            "voided": rng.voided(),
        }
        for _ in range(rng.choice([1, 1, 1, 2])):
            add_row("patient_state", **state)


def _random_observation(rng, concept_id, obs_datetime):
    obs_date = obs_datetime and obs_datetime.date()
    value_datetime = rng.choice(
        [rng.time(obs_date)] * 12
        + [datetime(2000, 1, 1), datetime(2022, 3, 4), datetime(2022, 3, 3, 23)]
    )
    return {
        "concept_id": concept_id,
        "obs_datetime": rng.maybe(obs_datetime),
        "value_datetime": rng.maybe(value_datetime),
        "value_coded": rng.choice([None, None, 1256, 1256, 1306, 23814, 23904, 1]),
        "value_numeric": (
            rng.pick(NUMBERS) if concept_id == 856 or rng.random() < 0.2 else None
        ),
        "value_coded_name_id": rng.pick(range(8)),
    }


def _add_encounters(add_row, rng, home_location_id):
    large_id = 2**40
    encounter_ids = iter(range(large_id, 2 * large_id))
    obs_ids = iter(rng.sample(range(large_id), 5000))

    def add_obs(obs, person_id, encounter_id):
        uuid = rng.maybe(f"o{rng.randrange(1500)}")
        add_row(
            "obs",
            obs_id=next(obs_ids),
            uuid=uuid,
            person_id=person_id,
            encounter_id=encounter_id,
            **obs,
            **rng.entry(),
        )

    for _ in range(10 * NUM_PEOPLE):
        patient_id, encounter_type, timestamp = (
            rng.patient(),
            rng.pick([18, 18, 18, 6, 6, 9, 13, 53, 5]),
            rng.maybe(rng.time()),
        )
        concepts = CONCEPTS.get(encounter_type, [5096, 856])
        observations = [
            _random_observation(rng, rng.choice(concepts), timestamp)
            for _ in range(rng.randrange(4))
        ]
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            encounter_id = next(encounter_ids)
            add_row(
                "encounter",
                encounter_id=encounter_id,
                patient_id=patient_id,
                encounter_type=encounter_type,
                encounter_datetime=timestamp,
                location_id=rng.pick([home_location_id] * 12 + [home_location_id + 1]),
                form_id=rng.pick(range(8)),
                **rng.entry(),
            )
            for obs in observations + observations[: rng.choice([0, 0, 0, 1])]:
                add_obs(
                    obs,
                    rng.choice([patient_id] * 20 + [2]),
                    rng.choice([encounter_id] * 30 + [None, 7]),
                )
    for _ in range(NUM_PEOPLE // 2):
        add_obs(_random_observation(rng, 5002, rng.time(DAYS[6])), rng.patient(), None)


def _legacy_index_rows(rng):
    date_columns = {
        "patient": ["birth_date"],
        "drug_pickup": ["pickup_date", "next_scheduled"],
        "viral_load": ["data_cv"],
        "patient_visit": ["date_visit", "next_scheduled"],
        "person_attribute": [],
        "patient_program": ["data_admissao", "data_saida", "data_fim_tratamento"],
    }
    # Deliberate mojibake: names mis-decoded once, twice, partially, and next to a non-Latin-1 character.
    names = [
        "JoÃ£o",
        "JoÃ\x83Â£o",
        "JoÃ£o João",
        "JoÃ£o €",
        "João",
        "Ana",
        "",
        "Ã",
        "í\xa0\x80",
    ]
    column_values = {
        "patient": {
            "full_name": names,
            "gender": ["F"],
            "identifier": TEXTS,
            "patientid": range(NUM_PEOPLE),
        },
        "viral_load": {
            "viral_load_value": ["40", ""],
            "viral_load_type": ["Numerico"],
            "origem_result": ["2000/01/01"],
        },
        "patient_program": {"estado": ["ABANDONO", "2000/01/01"]},
        "person_attribute": {"person_attribute_type": ["telefone"], "value": TEXTS},
    }
    for table in list(date_columns) * 80:
        row = {
            "table_name": table,
            **{
                name: rng.pick([date(2000, 1, 1), rng.day()])
                for name in date_columns[table]
            },
        }
        row.update(
            {
                name: rng.pick(values)
                for name, values in column_values.get(table, {}).items()
            }
        )
        row["uuid" if table == "patient" else "patient_uuid"] = rng.maybe(
            f"p{rng.randrange(500)}"
        )
        if table != "person_attribute":
            row["location_uuid"] = rng.choice([uuid for _, uuid in LOCATIONS])
            row.setdefault("uuid", rng.maybe(f"o{rng.randrange(1500)}"))
        yield from [row] * rng.choice([1, 1, 2])


def generate_edge_case_tables(seed=1):
    """Generate rows for every source table, as lists of dicts keyed by table name."""
    rng = _RandomValues(seed)
    tables = defaultdict(list)
    location_settings = {
        **DEFAULT_LOCATIONS,
        "only_metadata": "Ilha",
        "unreachable": "Vila",
    }
    tables["site_db"] = [
        {"source_db": name, "default_location": setting}
        for name, setting in location_settings.items()
    ]
    for id_offset, database in enumerate(
        [*DEFAULT_LOCATIONS, "unlisted", "only_metadata"]
    ):

        def add_row(table, source_db=database, **values):
            tables[table].append({"source_db": source_db, **values})

        _add_metadata(add_row, rng, id_offset)
        if database != "only_metadata":
            home_location_id = HOME_LOCATION_BY_DB.get(database, 3) + id_offset
            _add_people(add_row, rng)
            _add_programs(add_row, rng, home_location_id)
            _add_encounters(add_row, rng, home_location_id)
    tables["old_index"] = list(_legacy_index_rows(rng))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
