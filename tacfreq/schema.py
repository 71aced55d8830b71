"""Names shared by every job: event types, their tables and the record layout."""

from __future__ import annotations

# Event types of call records, each with the name of the stage table that holds
# its newly staged records. The stage tables carry no type column.
STAGE_TABLES = {
    "gprsCall": "stage_gprs_call",
    "mobileOriginatedCall": "stage_mo_call",
    "mobileTerminatedCall": "stage_mt_call",
    "supplServiceEvent": "stage_suppl_event",
}
EVENT_TYPES = tuple(STAGE_TABLES)

# Earlier, already enriched records of all types, and the manifest of dates.
HISTORY_TABLE = "call_history"
MANIFEST_TABLE = "event_dates"

# The 69 columns of a call record, in record order.
RECORD_COLUMNS = (
    "id", "call_event_date", "version", "filename", "sender", "recipient",
    "location_area", "cause_for_term", "file_sequence_number",
    "rap_file_sequence_number", "tap_currency", "tap_decimal_places",
    "rec_entity_code", "charged_item", "charge_type", "call_type_level1",
    "call_type_level2", "call_type_level3", "camel_flag", "access_point_name_ni",
    "tele_service_code", "tac_code", "local_timestamp", "utc_time_offset",
    "imsi_hash", "imei_hash", "device_type", "manufacturer", "msisdn_hash",
    "msisdn_country_code", "pdp_address_hash", "cell_id_hash", "charging_id",
    "call_reference", "event_reference", "called_number_network_code",
    "dialled_digits_network_code", "called_party_gnf_iso2",
    "third_party_number_network_code", "camel_destination_number_network_code",
    "sms_destination_number_network_code", "calling_number_network_code",
    "sms_originator_network_code", "non_charged_party_number_network_code",
    "requested_number_network_code", "clir_indicator",
    "total_call_event_duration", "data_volume_incoming", "data_volume_outgoing",
    "charge", "chargeable_units", "charged_units", "total_charge",
    "total_chargeable_units", "total_charged_units", "tax_value", "m2m_flag",
    "json_object", "load_date", "called_number_hash", "dialled_digits",
    "third_party_number", "camel_destination_number", "sms_destination_number",
    "calling_number_hash", "sms_originator", "msisdn_trunc_hash",
    "called_number_trunc_hash", "calling_number_trunc_hash",
)

# Column names the jobs compute on.
EVENT_TYPE = "event_type"
EVENT_DATE = "event_date"
CALL_DATE = "call_event_date"
TAC = "tac_code"
DEVICE = "imei_hash"
SIM = "imsi_hash"
FREQUENCY = "tac_frequency"
STORED_FREQUENCY = "stored_tac_frequency"
LOAD_DATE = "load_date"
M2M_FLAG = "m2m_flag"

# Directory and column name that carries the event type in the store of
# earlier records.
HISTORY_TYPE_COLUMN = "call_event_detail"

# A scope is one event type on one call date; a frequency key adds the model.
SCOPE = (EVENT_TYPE, CALL_DATE)
FREQUENCY_KEY = (EVENT_TYPE, CALL_DATE, TAC)
