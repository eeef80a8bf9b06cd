"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

Each constant computes one job's result over the stored tables registered as
views under their own names (``winlog_events``, ``alert_index``,
``tactic_order``, ...). They are written independently of the Spark code,
from the definitions of the results, and serve as test oracles. Regexes are
RE2; lookaheads are written as ``contains`` on single lines instead.
"""

from __future__ import annotations

SYSMON = "'Microsoft-Windows-Sysmon/Operational'"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


# Delivered rows with resolved host and event identity (no deduplication).
_KEYED = """
keyed AS (
  SELECT w.*, coalesce(w.computer_name, w.host, w.beat.hostname) AS rhost, w.event_time AS ts,
         sha256(concat_ws(':', coalesce(w.computer_name, w.host, w.beat.hostname), w.log_name,
                          w.record_number, CAST(epoch_ms(w.event_time) AS VARCHAR))) AS event_uid
  FROM winlog_events w
)"""

# Normalised events: one row per event_uid, the row of the smallest doc_id.
_EVENTS = (
    "WITH"
    + _KEYED
    + f""",
ev_all AS (
  SELECT event_uid, doc_id, ts, rhost AS host, log_name, event_id, record_number, level,
         process_id AS top_process_id,
         event_data.Image AS image, event_data.ParentImage AS parent_image,
         event_data.CommandLine AS command_line, event_data.ProcessGuid AS process_guid,
         event_data.ParentProcessGuid AS parent_process_guid,
         {_num('event_data.ProcessId')} AS process_id,
         {_num('event_data.ParentProcessId')} AS parent_process_id,
         event_data.SourceIp AS source_ip, {_num('event_data.SourcePort')} AS source_port,
         event_data.DestinationIp AS destination_ip, {_num('event_data.DestinationPort')} AS destination_port,
         {_num('event_data.LogonType')} AS logon_type,
         event_data.AuthenticationPackageName AS auth_package,
         event_data.TargetUserName AS target_user_name, event_data.TargetDomainName AS target_domain_name,
         event_data.param1 AS param1, event_data.param2 AS param2,
         event_data.DestinationPort AS dport_text, event_data.UtcTime AS utc_text
  FROM keyed
  QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY doc_id) = 1
),
ev AS (SELECT * FROM ev_all WHERE ts IS NOT NULL)"""
)

NORMALIZED_EVENTS_SQL = _EVENTS + (
    "\nSELECT event_uid, doc_id, ts, host, log_name, event_id, record_number, level, top_process_id, image, "
    "parent_image, command_line, process_guid, parent_process_guid, process_id, parent_process_id, source_ip, "
    "source_port, destination_ip, destination_port, logon_type, auth_package, target_user_name, "
    "target_domain_name, param1, param2 FROM ev_all"
)

_PROC = f"(log_name = {SYSMON} AND event_id = 1)"
_NET = f"(log_name = {SYSMON} AND event_id = 3)"
_LOGON = "(log_name = 'Security' AND event_id = 4624)"
_R01 = f"{_PROC} AND regexp_matches(image, 'cmd.exe') AND NOT regexp_matches(parent_image, 'explorer.exe')"
# R01 over the parent side ``p`` of a correlation.
_P_R01 = (
    f"p.log_name = {SYSMON} AND p.event_id = 1 AND regexp_matches(p.image, 'cmd.exe') "
    "AND NOT regexp_matches(p.parent_image, 'explorer.exe')"
)

# Row-rule predicates per (rule, profile); both profiles share an entry unless split.
_ROW_RULES = {
    ("R01", "both"): _R01,
    ("R03", "both"): f"{_PROC} AND (contains(image, 'C:\\RECYCLER\\') OR contains(image, 'C:\\SystemVolumeInformation\\') "
    "OR contains(image, 'C:\\Windows\\Tasks\\') OR contains(image, 'C:\\Windows\\debug\\'))",
    ("R04", "both"): f"{_NET} AND destination_port = 445",
    ("R05", "both"): f"{_PROC} AND regexp_matches(image, 'at.exe')",
    ("R06", "literal"): f"{_NET} AND destination_port = 3389 AND source_port = 3389",
    ("R06", "corrected"): f"{_NET} AND (destination_port = 3389 OR source_port = 3389)",
    ("R07", "both"): f"{_PROC} AND contains(command_line, ' a ')",
    ("R08", "both"): f"{_PROC} AND regexp_matches(image, 'schtasks.exe')",
    ("R09", "both"): f"{_PROC} AND regexp_matches(image, 'rundll32.exe') AND NOT regexp_matches(parent_image, 'explorer.exe')",
    ("R10", "both"): f"{_PROC} AND regexp_matches(image, 'powershell.exe') AND NOT regexp_matches(parent_image, 'explorer.exe')",
    ("R12", "literal"): f"{_PROC} AND regexp_matches(image, 'services.exe') AND regexp_matches(image, 'cmd.exe')",
    ("R12", "corrected"): f"{_PROC} AND regexp_matches(parent_image, 'services.exe') AND regexp_matches(image, 'cmd.exe')",
    ("R13", "literal"): f"{_PROC} AND NOT regexp_matches(image, ' ') AND NOT regexp_matches(image, 'exe')",
    ("R13", "corrected"): f"{_PROC} AND regexp_matches(parent_image, 'services.exe') AND NOT starts_with(command_line, '\"') "
    "AND contains(command_line, ' ') AND NOT contains(image, ' ') "
    "AND NOT contains(lower(command_line), lower(regexp_extract(image, '([^\\\\]*)$', 1)))",
    ("R14", "literal"): "false",
    ("R14", "corrected"): f"{_PROC} AND regexp_matches(command_line, '(?i) .*(sethc|utilman|osk|narrator|magnify)\\.exe')",
    ("R15", "both"): f"{_PROC} AND regexp_matches(image, 'wsmprovhost.exe') AND regexp_matches(parent_image, 'svchost.exe')",
    ("R16", "both"): f"{_NET} AND destination_port IN (5985, 5986)",
    ("R17", "both"): f"{_PROC} AND regexp_matches(image, 'cmd.exe|powershell.exe') AND regexp_matches(parent_image, 'winlogon.exe')",
    ("R19", "both"): f"{_PROC} AND regexp_matches(image, 'wmic.exe') AND list_bool_or(list_transform("
    "regexp_split_to_array(command_line, '[\\n\\r\\x{85}\\x{2028}\\x{2029}]'), "
    "lambda l: contains(l, ' process call create ') AND contains(l, ' /node:')))",
    ("R20", "both"): "((log_name = 'System' AND event_id = 104) OR (log_name = 'Security' AND event_id IN (1100, 1102)))",
    ("R21", "both"): "log_name = 'System' AND event_id = 7036 AND param2 = 'stopped' AND regexp_matches(param1, 'Windows (Defender|Firewall)')",
    ("R22", "literal"): f"{_LOGON} AND target_user_name <> 'ANONYMOUS LOGON' AND auth_package = 'NTLM'",
    ("R22", "corrected"): f"{_LOGON} AND target_user_name <> 'ANONYMOUS LOGON' AND auth_package = 'NTLM' AND logon_type = 3 "
    "AND level = 'Information' AND upper(target_domain_name) = upper(split_part(host, '.', 1))",
    ("R23", "literal"): f"{_LOGON} AND logon_type <> 10 AND level = 'Information' AND auth_package = 'Negotiate'",
    ("R23", "corrected"): f"{_LOGON} AND logon_type = 10 AND level = 'Information' AND auth_package = 'Negotiate'",
}

_R18_TOOLS = f"{_PROC} AND regexp_matches(image, '(hostname|ipconfig|net|quser|qwinsta|systeminfo|tasklist|whoami).exe')"
_R18_SC = f"{_PROC} AND regexp_matches(image, 'sc.exe') AND regexp_matches(command_line, ' query| qc')"

_COLS = "event_uid, host, ts, log_name, event_id, record_number"


def _rule_rows(profile: str) -> list[str]:
    out = []
    for (rid, prof), pred in _ROW_RULES.items():
        if prof in ("both", profile):
            out.append(f"SELECT '{profile}' AS profile, '{rid}' AS rule_id, {_COLS} FROM ev WHERE {pred}")
    if profile == "literal":
        out.append(f"SELECT 'literal', 'R18', {_COLS} FROM ev WHERE {_R18_TOOLS}")
        out.append(f"SELECT 'literal', 'R18', {_COLS} FROM ev WHERE {_R18_SC}")
        out.append(
            f"SELECT 'literal', 'R02', {_COLS} FROM ev c WHERE c.log_name = {SYSMON} AND regexp_matches(c.image, 'reg.exe') "
            f"AND EXISTS (SELECT 1 FROM ev p WHERE {_P_R01} "
            "AND p.top_process_id = c.parent_process_id "
            "AND floor(epoch_us(p.ts) / 1800000000) = floor(epoch_us(c.ts) / 1800000000))"
        )
        out.append(
            f"SELECT 'literal', 'R11', m.event_uid, m.host, m.ts, m.log_name, m.event_id, m.record_number "
            f"FROM ev m JOIN ev e ON m.source_ip = e.source_ip AND m.destination_ip = e.destination_ip "
            f"WHERE m.log_name = {SYSMON} AND m.event_id = 3 AND m.destination_port = 135 "
            f"AND e.log_name = {SYSMON} AND e.event_id = 3 AND e.source_port >= 49152 AND e.destination_port >= 49152 "
            "AND floor(epoch_us(m.ts) / 1800000000) = floor(epoch_us(e.ts) / 1800000000) "
            "AND m.ts < e.ts AND epoch_us(e.ts) < floor((epoch_us(m.ts) + 120000000) / 86400000000) * 86400000000"
        )
    else:
        out.append(f"SELECT 'corrected', 'R18', {_COLS} FROM ev WHERE ({_R18_TOOLS}) OR ({_R18_SC})")
        out.append(
            f"SELECT 'corrected', 'R02', {_COLS} FROM ev c WHERE c.log_name = {SYSMON} AND c.event_id = 1 "
            "AND regexp_matches(c.image, 'reg.exe') AND EXISTS (SELECT 1 FROM ev p WHERE "
            f"{_P_R01} "
            "AND p.host = c.host AND p.process_guid = c.parent_process_guid "
            "AND p.ts <= c.ts AND c.ts <= p.ts + INTERVAL 30 MINUTE)"
        )
        out.append(
            f"SELECT 'corrected', 'R11', {_COLS} FROM ev m WHERE m.log_name = {SYSMON} AND m.event_id = 3 "
            "AND m.destination_port = 135 AND EXISTS (SELECT 1 FROM ev e WHERE "
            f"e.log_name = {SYSMON} AND e.event_id = 3 AND e.source_port >= 49152 AND e.destination_port >= 49152 "
            "AND e.source_ip = m.source_ip AND e.destination_ip = m.destination_ip "
            "AND m.ts < e.ts AND e.ts < m.ts + INTERVAL 2 MINUTE)"
        )
    return out


# Rule labels: rule, tactics, techniques (as the alerts carry them).
_LABELS = """
labels(rule_id, tactics, techniques) AS (VALUES
  ('R01', ['Execution'], ['Command-Line Interface']),
  ('R02', ['Discovery', 'Defense Evasion', 'Persistence', 'Privilege Escalation'], ['Query Registry', 'Modify Registry', 'Registry Run Keys / Start Folder', 'Service Registry Permissions Weakness']),
  ('R03', ['Defense Evasion'], ['Masquerading']),
  ('R04', ['Command and Control', 'Lateral Movement', 'Defense Evasion', 'Persistence', 'Privilege Escalation'], ['Remote File Copy', 'Windows Admin Shares', 'Legitimate Credentials']),
  ('R05', ['Execution', 'Persistence', 'Privilege Escalation'], ['Scheduled Task']),
  ('R06', ['Lateral Movement'], ['Remote Desktop Protocol']),
  ('R07', ['Defense Evasion'], ['Masquerading']),
  ('R08', ['Execution', 'Persistence', 'Privilege Escalation'], ['Scheduled Task']),
  ('R09', ['Defense Evasion', 'Execution'], ['Rundll32']),
  ('R10', ['Defense Evasion', 'Execution'], ['PowerShell', 'Scripting']),
  ('R11', ['Defense Evasion', 'Persistence', 'Privilege Escalation', 'Lateral Movement'], ['Legitimate Credentials', 'Remote Services']),
  ('R12', ['Persistence', 'Privilege Escalation'], ['New Service']),
  ('R13', ['Persistence', 'Privilege Escalation'], ['Path Interception']),
  ('R14', ['Execution', 'Persistence', 'Privilege Escalation'], ['Accessibility Features']),
  ('R15', ['Persistence', 'Privilege Escalation'], ['New Service']),
  ('R16', ['Lateral Movement'], ['Windows Remote Management']),
  ('R17', ['Execution', 'Persistence', 'Privilege Escalation'], ['Accessibility Features']),
  ('R18', ['Discovery'], ['Account Discovery', 'Permission Groups', 'Local Network Configuration', 'System Information', 'System Owner/User', 'Process Discovery', 'System Service Discovery']),
  ('R19', ['Execution'], ['Windows Management Instrumentation']),
  ('R20', ['Defense Evasion'], ['Indicator Blocking']),
  ('R21', ['Defense Evasion'], ['Indicator Blocking']),
  ('R22', ['Lateral Movement'], ['Pass the Hash']),
  ('R23', ['Lateral Movement'], ['Legitimate Credentials'])
)"""

_BOTH = " UNION ALL ".join(_rule_rows("literal") + _rule_rows("corrected"))
_CORRECTED = " UNION ALL ".join(_rule_rows("corrected"))
_LITERAL = " UNION ALL ".join(_rule_rows("literal"))


def _alerts(rows: str) -> str:
    return (
        _EVENTS
        + ",\n"
        + _LABELS
        + f""",
hits AS ({rows}),
alerts AS (
  SELECT h.profile, h.rule_id, h.event_uid, h.host, h.ts, h.log_name, h.event_id, h.record_number,
         l.tactics,
         CASE WHEN h.profile = 'literal' AND h.rule_id = 'R19' THEN ['Windows Management Instrumentation   ']
              ELSE l.techniques END AS techniques,
         CAST(h.ts AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM hits h JOIN labels l USING (rule_id)
)"""
    )


def rule_alerts_sql(rule_id: str) -> str:
    """Alerts of one rule under both profiles."""
    return _alerts(_BOTH) + (
        "\nSELECT profile, rule_id, event_uid, host, ts, log_name, event_id, record_number, tactics, techniques "
        f"FROM alerts WHERE rule_id = '{rule_id}'"
    )


DETECT_BACKFILL_SQL = _alerts(_CORRECTED) + (
    "\nSELECT rule_id, event_uid, host, ts, log_name, event_id, record_number, tactics, techniques, event_date FROM alerts"
)
DETECT_LITERAL_REPLAY_SQL = _alerts(_LITERAL) + (
    "\nSELECT rule_id, event_uid, host, ts, log_name, event_id, record_number, tactics, techniques, event_date FROM alerts"
)

RULE_HIT_COUNTS_SQL = _alerts(_BOTH) + """,
grid AS (SELECT p.profile, l.rule_id FROM (VALUES ('literal'), ('corrected')) p(profile), labels l)
SELECT g.profile, g.rule_id, count(a.rule_id) AS n_alerts, count(DISTINCT a.host) AS n_hosts,
       min(a.ts) AS first_ts, max(a.ts) AS last_ts
FROM grid g LEFT JOIN alerts a ON a.profile = g.profile AND a.rule_id = g.rule_id
GROUP BY g.profile, g.rule_id"""

RULE_SLICE_COUNTS_SQL = _alerts(_LITERAL) + """
SELECT rule_id, to_timestamp(CAST(floor(epoch_us(ts) / 1800000000) AS BIGINT) * 1800) AS slice_start,
       count(*) AS n_alerts, count(DISTINCT host) AS n_hosts
FROM alerts GROUP BY ALL"""

WRITE_BY_CHANNEL_SQL = _alerts(_CORRECTED) + """
SELECT event_date, log_name, count(*) AS n_alerts FROM alerts GROUP BY ALL"""

HOSTS_IN_RANGES_SQL = _alerts(_CORRECTED) + """,
fired AS (SELECT DISTINCT rule_id, host, event_date AS day FROM alerts),
days AS (SELECT DISTINCT day FROM fired)
SELECT rule_id, f.day AS from_date, t.day AS to_date, CAST(count(DISTINCT host) AS DOUBLE) AS n_hosts_approx
FROM days f JOIN days t ON f.day <= t.day JOIN fired h ON h.day BETWEEN f.day AND t.day
GROUP BY ALL"""

HOST_ASSESSMENT_REPORT_SQL = _alerts(_CORRECTED) + """,
scope(tactic) AS (VALUES ('Persistence'), ('Privilege Escalation'), ('Defense Evasion'), ('Discovery'),
                         ('Lateral Movement'), ('Execution'), ('Command and Control')),
tagged AS (
  SELECT DISTINCT a.host, a.event_uid, a.rule_id, a.ts, t.tactic, o.tactic_rank
  FROM alerts a, unnest(a.tactics) AS t(tactic), tactic_order o
  WHERE o.tactic = t.tactic AND t.tactic IN (SELECT tactic FROM scope)
),
firsts AS (SELECT host, tactic_rank, min(ts) AS f FROM tagged GROUP BY ALL),
pairs AS (
  SELECT a.host, count(*) FILTER (WHERE a.f < b.f) AS c, count(*) FILTER (WHERE a.f > b.f) AS d
  FROM firsts a JOIN firsts b ON a.host = b.host AND a.tactic_rank < b.tactic_rank GROUP BY ALL
),
per_host AS (SELECT host, count(*) AS n_alerts FROM alerts GROUP BY host),
cov AS (SELECT host, count(DISTINCT tactic_rank) AS n FROM tagged GROUP BY host)
SELECT h.host, h.n_alerts, CAST(coalesce(cov.n, 0) AS INT) AS n_tactics, coalesce(cov.n, 0) / 7.0 AS coverage,
       CAST(coalesce(p.c, 0) AS INT) AS concordant, CAST(coalesce(p.d, 0) AS INT) AS discordant,
       CASE WHEN coalesce(p.c, 0) + coalesce(p.d, 0) > 0 THEN p.c / (p.c + p.d) END AS order_score,
       CASE WHEN coalesce(cov.n, 0) / 7.0 >= 1.0 AND p.c / (p.c + p.d) >= 0.7 THEN 'likely' ELSE 'unlikely' END AS verdict
FROM per_host h LEFT JOIN cov USING (host) LEFT JOIN pairs p USING (host)"""

_NET_PAIRS = _EVENTS + f""",
pairs AS (
  SELECT m.event_uid AS m_uid, e.event_uid AS e_uid, m.source_ip, m.destination_ip, m.ts AS m_ts, e.ts AS e_ts
  FROM ev m JOIN ev e ON m.source_ip = e.source_ip AND m.destination_ip = e.destination_ip
  WHERE m.log_name = {SYSMON} AND m.event_id = 3 AND m.destination_port = 135
    AND e.log_name = {SYSMON} AND e.event_id = 3 AND e.source_port >= 49152 AND e.destination_port >= 49152
    AND m.ts < e.ts AND e.ts < m.ts + INTERVAL 2 MINUTE
)"""

FOLLOWED_BY_SQL = _NET_PAIRS + "\nSELECT * FROM pairs"

RPC_PAIR_COUNTS_SQL = _NET_PAIRS + """
SELECT source_ip, destination_ip, count(*) AS n_pairs, count(DISTINCT m_uid) AS n_first,
       min(m_ts) AS first_ts, max(e_ts) AS last_ts
FROM pairs GROUP BY ALL"""

CHILDREN_OF_SQL = _EVENTS + f"""
SELECT c.event_uid AS child_uid, p.event_uid AS parent_uid, c.host, c.ts AS child_ts, p.ts AS parent_ts,
       c.image AS child_image, p.image AS parent_image
FROM ev c JOIN ev p ON c.host = p.host AND c.parent_process_guid = p.process_guid
WHERE c.log_name = {SYSMON} AND c.event_id = 1 AND p.log_name = {SYSMON} AND p.event_id = 1
  AND p.ts <= c.ts AND c.ts <= p.ts + INTERVAL 30 MINUTE"""

ASSIGN_SLICES_SQL = _EVENTS + """,
k AS (SELECT event_uid, epoch_us(ts) AS us, CAST(floor(epoch_us(ts) / 1800000000) AS BIGINT) AS s FROM ev),
both_ends AS (
  SELECT event_uid, s FROM k
  UNION ALL SELECT event_uid, s - 1 FROM k WHERE us = s * 1800000000
)
SELECT event_uid, to_timestamp(s * 1800) AS slice_start, to_timestamp((s + 1) * 1800) AS slice_end
FROM both_ends"""

COMPLETE_SLICES_SQL = _EVENTS + """,
k AS (SELECT CAST(floor(epoch_us(ts) / 1800000000) AS BIGINT) AS s FROM ev)
SELECT to_timestamp(s * 1800) AS slice_start, count(*) AS n_events FROM k
WHERE to_timestamp((s + 1) * 1800) < TIMESTAMPTZ '2026-10-25 12:00:00+00'
GROUP BY s"""

DISTINCT_VALUES_SQL = "WITH" + _KEYED + """
SELECT log_name, event_id, count(*) AS n_rows, count(DISTINCT event_uid) AS n_events FROM keyed GROUP BY ALL"""

REDELIVERED_EVENTS_SQL = "WITH" + _KEYED + """
SELECT event_uid, count(*) AS n_rows, count(DISTINCT doc_id) AS n_doc_ids, min(doc_id) AS first_doc_id
FROM keyed GROUP BY event_uid HAVING count(*) >= 2"""

EVENT_VOLUME_DAILY_SQL = "WITH" + _KEYED + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, rhost AS host, log_name, count(*) AS n_rows,
       count(DISTINCT event_uid) AS n_events
FROM keyed WHERE ts IS NOT NULL GROUP BY ALL"""

HOST_NAME_VARIANTS_SQL = """
SELECT beat.hostname AS beat_hostname, count(DISTINCT coalesce(computer_name, host, beat.hostname)) AS n_variants,
       list_sort(list(DISTINCT coalesce(computer_name, host, beat.hostname))) AS variants, count(*) AS n_rows
FROM winlog_events WHERE beat.hostname IS NOT NULL GROUP BY beat.hostname"""

TIME_RANGE_SQL = """
SELECT doc_id, event_time AS ts, coalesce(computer_name, host, beat.hostname) AS host, log_name, event_id
FROM winlog_events
WHERE event_time >= TIMESTAMPTZ '2026-10-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-10-16 00:00:00+00'"""

OF_KIND_SQL = """
SELECT doc_id, event_time AS ts, coalesce(computer_name, host, beat.hostname) AS host, event_id,
       event_data.TargetUserName AS target_user_name, event_data.LogonType AS logon_type
FROM winlog_events WHERE log_name = 'Security' AND event_id IN (4624, 4625)"""

PROJECT_FIELDS_SQL = f"""
SELECT doc_id, event_time AS ts, coalesce(computer_name, host, beat.hostname) AS host,
       event_data.SourceIp AS src_ip, event_data.SourcePort AS src_port,
       event_data.DestinationIp AS dst_ip, event_data.DestinationPort AS dst_port
FROM winlog_events WHERE log_name = {SYSMON} AND event_id = 3"""

PATH_BASENAME_SQL = _EVENTS + f"""
SELECT image, regexp_extract(image, '([^\\\\]*)$', 1) AS basename, count(*) AS n_events
FROM ev WHERE log_name = {SYSMON} AND event_id = 1 AND image IS NOT NULL GROUP BY image"""

TEXT_TO_NUMBER_SQL = _EVENTS + f"""
SELECT dport_text AS port_text, {_num('dport_text')} AS port, count(*) AS n_events
FROM ev_all WHERE log_name = {SYSMON} AND event_id = 3 GROUP BY dport_text"""

MATCHES_ANY_SQL = _EVENTS + f"""
SELECT event_uid,
       regexp_matches(command_line, 'whoami') OR regexp_matches(command_line, 'net (user|group) ')
         OR regexp_matches(command_line, 'systeminfo') AS any_match,
       false AS empty_match
FROM ev WHERE log_name = {SYSMON} AND event_id = 1"""

MATCHES_ALL_SQL = _EVENTS + f"""
SELECT event_uid,
       list_bool_or(list_transform(regexp_split_to_array(command_line, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]'),
                                   lambda l: contains(l, ' process call create ') AND contains(l, ' /node:'))) AS all_match
FROM ev WHERE log_name = {SYSMON} AND event_id = 1"""

CLOCK_SKEW_HOSTS_SQL = _EVENTS + f""",
sk AS (
  SELECT host, abs(epoch_us(ts) - epoch_us(try_strptime(utc_text || ' +0000', '%Y-%m-%d %H:%M:%S.%g %z'))) / 1e6 AS s
  FROM ev WHERE log_name = {SYSMON}
)
SELECT host, count(*) AS n_events, count(*) FILTER (WHERE s > 3600) AS n_skewed, max(s) AS max_abs_skew_s
FROM sk WHERE s IS NOT NULL GROUP BY host"""

# Stored alerts: resolved host, known tactic labels only, each alert once per distinct label.
_STORED = """
WITH a AS (
  SELECT doc_id, event_time AS ts, coalesce(computer_name, host, beat.hostname) AS host, log_name, record_number,
         tactics, technique AS techniques
  FROM alert_index
),
tagged AS (
  SELECT DISTINCT a.doc_id, a.host, a.ts, a.techniques, t.tactic, o.tactic_rank
  FROM a, unnest(a.tactics) AS t(tactic), tactic_order o WHERE o.tactic = t.tactic
),
scope(tactic) AS (VALUES ('Persistence'), ('Privilege Escalation'), ('Defense Evasion'), ('Discovery'),
                         ('Lateral Movement'), ('Execution'), ('Command and Control'))"""

TACTIC_COUNTS_SQL = _STORED + """
SELECT o.tactic_rank, o.tactic, count(t.doc_id) AS n FROM tactic_order o LEFT JOIN tagged t USING (tactic)
GROUP BY o.tactic_rank, o.tactic"""

TACTIC_SHARE_SQL = _STORED + """,
c AS (SELECT o.tactic, count(t.doc_id) AS n FROM tactic_order o LEFT JOIN tagged t USING (tactic) GROUP BY o.tactic)
SELECT tactic, n, CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () END AS share FROM c"""

TECHNIQUES_BY_TACTIC_SQL = _STORED + """,
p AS (SELECT DISTINCT doc_id, tactic, u.technique FROM tagged, unnest(techniques) AS u(technique)),
c AS (SELECT tactic, technique, count(*) AS n FROM p GROUP BY ALL)
SELECT tactic, technique, n, n / sum(n) OVER (PARTITION BY tactic) AS share FROM c"""

HOST_SUMMARY_SQL = _STORED + """
SELECT host, count(*) AS n_alerts, min(ts) AS first_ts, max(ts) AS last_ts FROM a GROUP BY host"""

TACTIC_SERIES_SQL = _STORED + """,
b AS (SELECT tactic, to_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600) AS bucket_start
      FROM tagged WHERE ts IS NOT NULL),
c AS (SELECT tactic, bucket_start, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT min(bucket_start) AS lo, max(bucket_start) AS hi FROM c),
g AS (SELECT o.tactic, unnest(generate_series(r.lo, r.hi, INTERVAL 1 HOUR)) AS bucket_start FROM tactic_order o, r WHERE r.lo IS NOT NULL)
SELECT g.tactic, g.bucket_start, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (tactic, bucket_start)"""

MOVING_AVERAGE_SQL = (
    "WITH series AS (" + TACTIC_SERIES_SQL.replace("\nWITH a AS", "\nWITH a AS", 1) + ")"
    """
SELECT tactic, bucket_start, n,
       CASE WHEN count(*) OVER w = 5 THEN avg(n) OVER w END AS n_avg
FROM series WINDOW w AS (PARTITION BY tactic ORDER BY bucket_start ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""
)

ALERT_LOG_SQL = _STORED + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, doc_id) AS INT) AS pos, doc_id, ts, host, log_name, tactics, techniques
FROM a ORDER BY ts DESC NULLS LAST, doc_id LIMIT 100"""

HOST_COVERAGE_SQL = _STORED + """,
h AS (SELECT DISTINCT host FROM a),
n AS (SELECT host, count(DISTINCT tactic) AS n FROM tagged WHERE tactic IN (SELECT tactic FROM scope) GROUP BY host)
SELECT h.host, CAST(coalesce(n.n, 0) AS INT) AS n_tactics, coalesce(n.n, 0) / 7.0 AS coverage FROM h LEFT JOIN n USING (host)"""

HOST_PROGRESSION_SQL = _STORED + """,
h AS (SELECT DISTINCT host FROM a),
f AS (SELECT host, tactic_rank, min(ts) AS f FROM tagged WHERE ts IS NOT NULL AND tactic IN (SELECT tactic FROM scope) GROUP BY ALL),
p AS (SELECT x.host, count(*) FILTER (WHERE x.f < y.f) AS c, count(*) FILTER (WHERE x.f > y.f) AS d
      FROM f x JOIN f y ON x.host = y.host AND x.tactic_rank < y.tactic_rank GROUP BY x.host)
SELECT h.host, CAST(coalesce(p.c, 0) AS INT) AS concordant, CAST(coalesce(p.d, 0) AS INT) AS discordant,
       CASE WHEN coalesce(p.c, 0) + coalesce(p.d, 0) > 0 THEN p.c / (p.c + p.d) END AS order_score
FROM h LEFT JOIN p USING (host)"""

HOST_ASSESSMENT_SQL = (
    "WITH cov AS (" + HOST_COVERAGE_SQL + "), prog AS (" + HOST_PROGRESSION_SQL + ")"
    """
SELECT host, coverage, order_score,
       CASE WHEN coverage >= 1.0 AND order_score >= 0.7 THEN 'likely' ELSE 'unlikely' END AS verdict
FROM cov JOIN prog USING (host)"""
)

HOST_TACTIC_TIMELINE_SQL = _STORED + """
SELECT host, tactic, tactic_rank, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n
FROM tagged WHERE ts IS NOT NULL GROUP BY ALL"""

DRILL_DOWN_SQL = _STORED + """
SELECT doc_id, ts, host, tactics, techniques FROM a
WHERE host IN ('SRV-DC01') AND list_has_any(tactics, ['Lateral Movement'])
  AND ts >= TIMESTAMPTZ '2026-09-28 00:00:00+00' AND ts < TIMESTAMPTZ '2026-10-05 00:00:00+00'"""

ALERT_INDEX_DEDUPE_SQL = """
WITH a AS (
  SELECT doc_id, event_time AS ts, coalesce(computer_name, host, beat.hostname) AS host, log_name, record_number,
         tactics, technique AS techniques,
         sha256(concat_ws(':', coalesce(computer_name, host, beat.hostname), log_name, record_number,
                          CAST(epoch_ms(event_time) AS VARCHAR))) AS event_uid
  FROM alert_index
)
SELECT event_uid, tactics, techniques, min(doc_id) AS doc_id, count(*) AS copies,
       arg_min(host, doc_id) AS host, arg_min(ts, doc_id) AS ts, arg_min(log_name, doc_id) AS log_name,
       arg_min(record_number, doc_id) AS record_number
FROM a GROUP BY event_uid, tactics, techniques"""

ALERT_PREVALENCE_SQL = f"""
WITH alerts AS ({DETECT_BACKFILL_SQL}), events AS ({NORMALIZED_EVENTS_SQL}),
named AS (
    SELECT a.*, lower(string_split(image, chr(92))[-1]) AS program, lower(string_split(parent_image, chr(92))[-1]) AS parent
    FROM alerts a JOIN events e USING (event_uid)
)
SELECT rule_id, program, parent, count(*) AS n_alerts, count(DISTINCT host) AS n_hosts,
       count(DISTINCT host) / (SELECT count(DISTINCT host) FROM events WHERE ts IS NOT NULL)::DOUBLE AS host_share,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM named GROUP BY rule_id, program, parent
"""

HOST_ALERT_BURST_SQL = f"""
WITH alerts AS (
    SELECT host, floor(epoch_us(ts) / 3600000000)::BIGINT AS hour FROM ({ALERT_INDEX_DEDUPE_SQL}) WHERE ts IS NOT NULL
),
span AS (SELECT max(hour) - min(hour) + 1 AS hours FROM alerts),
totals AS (SELECT host, count(*) AS total FROM alerts GROUP BY host),
hourly AS (SELECT host, hour, count(*) AS n_alerts FROM alerts GROUP BY host, hour)
SELECT h.host, make_timestamp(hour * 3600000000) AS hour_start, n_alerts,
       total / hours::DOUBLE AS usual_rate, n_alerts / (total / hours::DOUBLE) AS ratio
FROM hourly h JOIN totals t ON h.host IS NOT DISTINCT FROM t.host, span
WHERE n_alerts >= 3 AND n_alerts * hours >= 10 * total
"""

SURVEY_SERIES_SQL = _EVENTS + f""",
p AS (SELECT *, lower(regexp_extract(image, '([^\\\\]*)$', 1)) AS program FROM ev WHERE {_PROC}),
s AS (SELECT * FROM p WHERE program IN ('at.exe', 'hostname.exe', 'ipconfig.exe', 'net.exe', 'quser.exe', 'qwinsta.exe',
  'reg.exe', 'sc.exe', 'schtasks.exe', 'systeminfo.exe', 'tasklist.exe', 'whoami.exe', 'wmic.exe'))
SELECT 'X01' AS rule_id, a.event_uid, any_value(a.host) AS host, any_value(a.ts) AS ts, any_value(a.log_name) AS log_name,
       any_value(a.event_id) AS event_id, any_value(a.record_number) AS record_number, ['Discovery', 'Execution'] AS tactics,
       ['Command-Line Interface'] AS techniques, CAST(any_value(a.ts) AS DATE) AS event_date
FROM s a JOIN s b ON a.host = b.host AND b.ts BETWEEN a.ts - INTERVAL 30 MINUTE AND a.ts
GROUP BY a.event_uid HAVING count(DISTINCT b.program) >= 3"""

WRITE_LATENCY_SQL = """
WITH w AS (
  SELECT *, (epoch_us(written_at) - epoch_us(event_time)) / 1e6 AS delay,
         (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS late, (epoch_us(written_at) - epoch_us(arrived_at)) / 1e6 AS wait
  FROM alert_writes
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_id, rule_id, event_uid ORDER BY written_at, write_id) = 1
)
SELECT run_id, batch_id, count(*) AS n_alerts, quantile_disc(delay, 0.5) AS p50_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s,
       max(delay) AS max_delay_s, quantile_disc(late, 0.95) AS p95_late_s, quantile_disc(wait, 0.95) AS p95_wait_s
FROM w GROUP BY run_id, batch_id"""

RELEASED_SLICES_SQL = _EVENTS + """
SELECT time_bucket(INTERVAL 30 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS slice_start, count(*) AS n_events FROM ev
GROUP BY slice_start
HAVING slice_start + INTERVAL 30 MINUTE < (SELECT max(ts) FROM ev) - INTERVAL 10 MINUTE"""

SILENT_HOSTS_SQL = _EVENTS + """,
h AS (SELECT DISTINCT lower(split_part(host, '.', 1)) AS host, ts FROM ev),
n AS (SELECT host, ts AS silent_from, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS silent_until FROM h)
SELECT * FROM n WHERE coalesce(silent_until, (SELECT max(ts) FROM h)) > silent_from + INTERVAL 12 HOUR"""

QUERIES = {
    "plugin_analytic_detect": SURVEY_SERIES_SQL,
    "alert_prevalence": ALERT_PREVALENCE_SQL,
    "host_alert_burst": HOST_ALERT_BURST_SQL,
    "normalize_events": NORMALIZED_EVENTS_SQL,
    "detect_backfill": DETECT_BACKFILL_SQL,
    "detect_literal_replay": DETECT_LITERAL_REPLAY_SQL,
    "alert_store_upsert": DETECT_BACKFILL_SQL,
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "rule_slice_counts": RULE_SLICE_COUNTS_SQL,
    "write_by_channel": WRITE_BY_CHANNEL_SQL,
    "distinct_hosts_any_range": HOSTS_IN_RANGES_SQL,
    "host_assessment_report": HOST_ASSESSMENT_REPORT_SQL,
    "followed_by": FOLLOWED_BY_SQL,
    "rpc_pair_counts": RPC_PAIR_COUNTS_SQL,
    "children_of": CHILDREN_OF_SQL,
    "assign_slices": ASSIGN_SLICES_SQL,
    "complete_slices": COMPLETE_SLICES_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "redelivered_events": REDELIVERED_EVENTS_SQL,
    "event_volume_daily": EVENT_VOLUME_DAILY_SQL,
    "host_name_variants": HOST_NAME_VARIANTS_SQL,
    "time_range": TIME_RANGE_SQL,
    "of_kind": OF_KIND_SQL,
    "project_fields": PROJECT_FIELDS_SQL,
    "path_basename": PATH_BASENAME_SQL,
    "matches_any": MATCHES_ANY_SQL,
    "matches_all": MATCHES_ALL_SQL,
    "tactic_counts": TACTIC_COUNTS_SQL,
    "tactic_share": TACTIC_SHARE_SQL,
    "techniques_by_tactic": TECHNIQUES_BY_TACTIC_SQL,
    "host_summary": HOST_SUMMARY_SQL,
    "tactic_series": TACTIC_SERIES_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "alert_log": ALERT_LOG_SQL,
    "host_coverage": HOST_COVERAGE_SQL,
    "host_progression": HOST_PROGRESSION_SQL,
    "host_assessment": HOST_ASSESSMENT_SQL,
    "host_tactic_timeline": HOST_TACTIC_TIMELINE_SQL,
    "drill_down": DRILL_DOWN_SQL,
    "alert_index_dedupe": ALERT_INDEX_DEDUPE_SQL,
    "text_to_number": TEXT_TO_NUMBER_SQL,
    "clock_skew_hosts": CLOCK_SKEW_HOSTS_SQL,
}
for _rid, _name in [
    ("R01", "cmd_spawn"), ("R02", "reg_from_shell"), ("R03", "run_location"), ("R04", "smb_request"),
    ("R05", "at_execution"), ("R06", "rdp_connection"), ("R07", "archiving"), ("R08", "schtasks"),
    ("R09", "rundll32"), ("R10", "powershell"), ("R11", "rpc_activity"), ("R12", "service_cmd"),
    ("R13", "path_interception"), ("R14", "accessibility_debugger"), ("R15", "remote_powershell"),
    ("R16", "winrm"), ("R17", "winlogon_shell"), ("R18", "host_discovery"), ("R19", "wmic_remote"),
    ("R20", "log_cleared"), ("R21", "defence_stopped"), ("R22", "local_logon"), ("R23", "rdp_logon"),
]:
    QUERIES[f"rule_{_name}"] = rule_alerts_sql(_rid)
