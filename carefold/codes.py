"""Codes used by the clinic databases, and the labels that the index stores for them.

Labels are data that other systems match on, so their spelling must not be corrected.
"""

# Encounter types.
CLINICAL_ENCOUNTERS = (6, 9)
LABORATORY_ENCOUNTER = 13
PHARMACY_ENCOUNTER = 18
SUMMARY_CARD_ENCOUNTER = 53
CARE_ENCOUNTERS = (*CLINICAL_ENCOUNTERS, PHARMACY_ENCOUNTER)

# Observation concepts, and the treatment plan answer that means "therapy started".
VIRAL_LOAD_COPIES = 856
ART_START_DATE = 1190
TREATMENT_PLAN = 1255
PLAN_STARTED = 1256
VIRAL_LOAD_QUALITATIVE = 1305
NEXT_VISIT = 1410
CAUSE_OF_DEATH = 5002
NEXT_PICKUP = 5096

# Locale for cause-of-death names.
CAUSE_LOCALE = "pt"

# The antiretroviral therapy (ART) programme and its states.
ART_PROGRAM = 2
STATE_LABELS = {
    6: "ACTIVO NO PROGRAMA",
    7: "TRANSFERIDO PARA",
    8: "SUSPENSO",
    9: "ABANDONO",
    10: "OBITOU",
    29: "TRANSFERIDO DE",
}
EXIT_STATES = (7, 8, 9, 10)
ABANDONED = STATE_LABELS[9]
DIED = STATE_LABELS[10]

# Qualitative viral load labels, result types, and the high viral load threshold (copies/ml).
VIRAL_LOAD_LABELS = {
    1306: "Nivel baixo de detencao",
    23814: "Indectetavel",
    23905: "Menor que 10 copias/ml",
    23906: "Menor que 20 copias/ml",
    23907: "Menor que 40 copias/ml",
    23908: "Menor que 400 copias/ml",
    23904: "Menor que 839 copias/ml",
}
NUMERIC_RESULT = "Numerico"
QUALITATIVE_RESULT = "Qualitativa"
HIGH_VIRAL_LOAD = 1000

# Retention statuses, and the days a patient may be overdue and still count as in care.
ACTIVE = "ACTIVO EM TARV"
LOST_TO_FOLLOW_UP = "ABANDONO NAO NOTIFICADO"
GRACE_DAYS = 28

# The person attribute that holds phone numbers.
PHONE_ATTRIBUTE = 9
PHONE_LABEL = "telefone"

# Sentinels that legacy loaders wrote for missing values in date and text columns.
SENTINEL_DATE = "2000-01-01"
SENTINEL_TEXT = "2000/01/01"
