"""Declared layouts of the JSON messages. Unknown fields are ignored on read.

Values declared STRING receive strings as given and any other JSON value as its
JSON text, so numbers keep their spelling. Maps of strings do the same per key.
"""

# App-log event: device fields, epoch-ms time, then a launch or a page view. ``mid`` is
# read as a variant, which tells the text "12" from the number 12.
APP_LOG_EVENT = (
    "common struct<ar:string, ba:string, ch:string, is_new:string, md:string,"
    " mid:variant, os:string, uid:string, vc:string>,"
    " ts bigint,"
    " start map<string,string>,"
    " page struct<page_id:string, last_page_id:string, item:string, item_type:string,"
    " source_type:string, during_time:bigint>,"
    " displays array<string>,"
    " err string"
)

# One element of a page's display list.
DISPLAY = "display_type string, item string, item_type string, order string, pos_id string"

# Change envelopes are read with their numbers quoted, so times and ids are text here.
# Maxwell change envelope.
MAXWELL_CHANGE = (
    "database string, table string, type string, ts string, xid string,"
    " data map<string,string>, old map<string,string>"
)

# Canal change envelope: several row images per message, changed at ``es``.
CANAL_CHANGE = (
    "database string, table string, type string, es string,"
    " data array<map<string,string>>, old array<map<string,string>>"
)

# Debezium change value: before and after images.
DEBEZIUM_CHANGE = (
    "before map<string,string>, after map<string,string>, op string, ts_ms string"
)
