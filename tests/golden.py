"""Hand-written event messages covering window edges, each validation rule and late data.

All of them are made up for the tests: subscriber numbers, ids and regions are invented.
"""

BATCHES = [
    [  # valid: window edges, a zero, an unknown key, a null region and a mistyped number
        '{"event_id":"v01","msisdn":"7701","event_type":"call","event_subtype":"incoming","duration_seconds":60,"region":"Norvale","cell_tower_id":1000,"timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"v02","msisdn":"7702","event_type":"call","event_subtype":"incoming","duration_seconds":0,"region":"Norvale","timestamp":"2025-11-08T10:04:59.999999Z"}',
        '{"event_id":"v03","msisdn":"7703","event_type":"call","event_subtype":"outgoing","duration_seconds":30,"region":"Ostmere","timestamp":"2025-11-08T10:05:00Z"}',
        '{"event_id":"v04","msisdn":"7704","event_type":"data_session","event_subtype":null,"uration_seconds":120,"data_mb":512.0,"region":"Norvale","timestamp":"2025-11-08T10:01:00Z"}',
        '{"event_id":"v05","msisdn":"7705","event_type":"balance_recharge","amount":100.10,"region":"Tarnholm","timestamp":"2025-11-08T10:02:00Z"}',
        '{"event_id":"v06","msisdn":"7706","event_type":"sms","event_subtype":"outgoing","timestamp":"2025-11-08T10:03:00Z"}',
        '{"event_id":"v07","msisdn":"7707","event_type":"data_session","data_mb":"abc","region":"Pellworth","timestamp":"2025-11-08T10:05:30Z"}',
    ],
    [  # valid: the same windows again, then the last instant of the day
        '{"event_id":"v08","msisdn":"7708","event_type":"data_session","data_mb":256.0,"region":"Norvale","timestamp":"2025-11-08T10:02:00Z"}',
        '{"event_id":"v09","msisdn":"7709","event_type":"balance_recharge","amount":200.20,"region":"Tarnholm","timestamp":"2025-11-08T10:03:00Z"}',
        '{"event_id":"v10","msisdn":"7710","event_type":"sms","event_subtype":"incoming","region":"Ostmere","timestamp":"2025-11-08T23:59:59.999999Z"}',
    ],
    [  # valid: midnight UTC written with an offset
        '{"event_id":"v11","msisdn":"7711","event_type":"sms","event_subtype":"incoming","region":"Ostmere","timestamp":"2025-11-09T05:00:00+05:00"}',
    ],
    [  # valid but late
        '{"event_id":"v12","msisdn":"7712","event_type":"call","event_subtype":"incoming","duration_seconds":5,"region":"Norvale","timestamp":"2025-11-08T10:00:30Z"}',
    ],
    [  # all invalid
        '{"event_id":"a01","event_type":"sms","timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a02","msisdn":"","event_type":"sms","timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a03","msisdn":"7703","event_type":"roaming","timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a04","msisdn":"7704","event_type":"call","duration_seconds":-1,"timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a05","msisdn":"7705","event_type":"data_session","data_mb":-0.5,"timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a06","msisdn":"","event_type":"balance_recharge","amount":-10,"timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a07","msisdn":"7707","timestamp":"2025-11-08T10:00:00Z"}',
        '{"event_id":"a08","msisdn":"7708","event_type":"sms"}',
        '{"event_id":"a09","msisdn":"7709","event_type":"sms","timestamp":"not-a-time"}',
        '{"event_id":"a10","msisdn":"7710","event_type":"data_session","data_mb":"NaN","timestamp":"2025-11-08T10:00:00Z"}',
        '{bad',
    ],
]

EXPECTED_FAILED_RULES = {
    "a01": "msisdn", "a02": "msisdn", "a03": "event_type", "a04": "duration_seconds", "a05": "data_mb",
    "a06": "msisdn,amount", "a07": "event_type", "a08": "timestamp", "a09": "timestamp", "a10": "data_mb",
    None: "msisdn,event_type,timestamp",
}

# (window_start, metric_type, metric_key) -> window total after consolidation.
EXPECTED_METRICS = {
    ("2025-11-08 10:00:00", "event_type_agg", "balance_recharge"): 300.3,
    ("2025-11-08 10:00:00", "event_type_agg", "call_incoming"): 3.0,
    ("2025-11-08 10:00:00", "event_type_agg", "data_session"): 0.75,
    ("2025-11-08 10:00:00", "event_type_agg", "sms_outgoing"): 1.0,
    ("2025-11-08 10:05:00", "event_type_agg", "call_outgoing"): 1.0,
    ("2025-11-08 10:05:00", "event_type_agg", "data_session"): None,
    ("2025-11-08 23:55:00", "event_type_agg", "sms_incoming"): 1.0,
    ("2025-11-09 00:00:00", "event_type_agg", "sms_incoming"): 1.0,
    ("2025-11-08 10:00:00", "region_agg", "Norvale"): 5.0,
    ("2025-11-08 10:00:00", "region_agg", "Ostmere"): 1.0,
    ("2025-11-08 10:00:00", "region_agg", "Pellworth"): 1.0,
    ("2025-11-08 10:00:00", "region_agg", "Tarnholm"): 2.0,
    ("2025-11-08 10:00:00", "region_agg", None): 1.0,
    ("2025-11-08 23:50:00", "region_agg", "Ostmere"): 1.0,
    ("2025-11-09 00:00:00", "region_agg", "Ostmere"): 1.0,
}

# With a one-minute watermark in append mode, the late call (v12) is dropped
# and the windows at the end of the day are still open.
EXPECTED_CLOSED_WINDOWS = {
    k: (2.0 if k == ("2025-11-08 10:00:00", "event_type_agg", "call_incoming")
        else 4.0 if k == ("2025-11-08 10:00:00", "region_agg", "Norvale") else v)
    for k, v in EXPECTED_METRICS.items() if not k[0].startswith(("2025-11-08 23", "2025-11-09"))
}

EXPECTED_DAILY = {
    ("2025-11-08", "total_events_count", "all_regions"): 11.0,
    ("2025-11-08", "region_total_events", "Norvale"): 5.0,
    ("2025-11-08", "region_total_events", "Ostmere"): 2.0,
    ("2025-11-08", "region_total_events", "Pellworth"): 1.0,
    ("2025-11-08", "region_total_events", "Tarnholm"): 2.0,
    ("2025-11-08", "region_total_events", None): 1.0,
    ("2025-11-09", "total_events_count", "all_regions"): 1.0,
    ("2025-11-09", "region_total_events", "Ostmere"): 1.0,
}


def message_rows():
    """(msg_partition, msg_offset, broker_ts, msg_value) for every golden message, batch by batch."""
    import datetime as dt

    rows, offset = [], 0
    for batch_no, batch in enumerate(BATCHES):
        arrival = dt.datetime(2025, 11, 9, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=batch_no)
        for text in batch:
            rows.append((0, offset, arrival, text))
            offset += 1
    return rows


def batch_offsets():
    """Offsets of each batch's messages, as assigned by ``message_rows``."""
    out, start = [], 0
    for batch in BATCHES:
        out.append(list(range(start, start + len(batch))))
        start += len(batch)
    return out
