"""The 23 built-in detection rules, in two profiles.

``literal`` evaluates each rule as the original analytics were coded, quirks
included; ``corrected`` follows what each analytic sets out to detect. Most
rules are predicates on one event (row rules); two correlate events (R02 links
a child process to its shell parent, R11 an RPC mapper call to the connection
that follows it).

Rules read normalised event columns (see ``operators.normalize``). Regex tests
are unanchored, case-sensitive Java regex searches, and a null field fails
both a test and its negation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracecraft.functions.text import host_prefix, matches_all, path_basename
from tracecraft.operators.correlate import THIRTY_MINUTES, TWO_MINUTES, children_of, followed_by, has_follower
from tracecraft.functions.time import to_micros
from tracecraft.schema import SECURITY, SYSMON, SYSTEM

PROFILES = ("literal", "corrected")
SLICE = THIRTY_MINUTES


@dataclass(frozen=True)
class Rule:
    """A detection analytic and the labels its alerts carry.

    A row rule has ``branches``: predicates whose matches are combined with
    UNION ALL, so an event matching two branches gives two alerts. A
    correlation rule has ``correlate``: a function from normalised events to
    the matching events; ``reads`` tells which events it can need, as partners
    or as matches (none given: all). ``channels`` lists the log names the rule reads.

    ``seeks`` and ``offers`` are arrays of keys that tell which events a correlation
    rule can pair: a match seeks a key that its partner offers. Null keys pair nothing.
    With them a stored result can be repaired around single events.
    """

    rule_id: str
    name: str
    tactics: tuple[str, ...]
    techniques: tuple[str, ...]
    channels: tuple[str, ...]
    branches: tuple[Column, ...] = ()
    correlate: Callable[[DataFrame], DataFrame] | None = None
    duration: dt.timedelta = SLICE
    profile: str = "corrected"
    reads: Column | None = None
    seeks: Column | None = None
    offers: Column | None = None

    @property
    def is_row_rule(self) -> bool:
        return self.correlate is None

    @property
    def needed(self) -> Column | None:
        """Which events the rule can need; ``None`` if it may need any."""
        return reduce(or_, self.branches) if self.is_row_rule else self.reads


def _c(name: str) -> Column:
    return F.col(name)


def _re(name: str, pattern: str) -> Column:
    return _c(name).rlike(pattern)


def _not_re(name: str, pattern: str) -> Column:
    return ~_c(name).rlike(pattern)


def proc() -> Column:
    """Sysmon process creation."""
    return (_c("log_name") == SYSMON) & (_c("event_id") == 1)


def net() -> Column:
    """Sysmon network connection."""
    return (_c("log_name") == SYSMON) & (_c("event_id") == 3)


def logon() -> Column:
    """Successful logon."""
    return (_c("log_name") == SECURITY) & (_c("event_id") == 4624)


# Rule labels: id, title, ATT&CK tactics, ATT&CK techniques (array order as emitted).
RULE_LABELS = {
    "R01": ("Processes Spawning cmd.exe", ["Execution"], ["Command-Line Interface"]),
    "R02": ("Reg.exe called from Command Shell", ["Discovery", "Defense Evasion", "Persistence", "Privilege Escalation"], ["Query Registry", "Modify Registry", "Registry Run Keys / Start Folder", "Service Registry Permissions Weakness"]),
    "R03": ("Suspicious Run Locations", ["Defense Evasion"], ["Masquerading"]),
    "R04": ("SMB Write Request", ["Command and Control", "Lateral Movement", "Defense Evasion", "Persistence", "Privilege Escalation"], ["Remote File Copy", "Windows Admin Shares", "Legitimate Credentials"]),
    "R05": ("Execution with AT", ["Execution", "Persistence", "Privilege Escalation"], ["Scheduled Task"]),
    "R06": ("RDP Connection Detection", ["Lateral Movement"], ["Remote Desktop Protocol"]),
    "R07": ("Command Line Usage of Archiving Software", ["Defense Evasion"], ["Masquerading"]),
    "R08": ("Execution with schtasks", ["Execution", "Persistence", "Privilege Escalation"], ["Scheduled Task"]),
    "R09": ("RunDLL32.exe monitoring", ["Defense Evasion", "Execution"], ["Rundll32"]),
    "R10": ("Powershell Execution", ["Defense Evasion", "Execution"], ["PowerShell", "Scripting"]),
    "R11": ("RPC Activity", ["Defense Evasion", "Persistence", "Privilege Escalation", "Lateral Movement"], ["Legitimate Credentials", "Remote Services"]),
    "R12": ("Services launching Cmd", ["Persistence", "Privilege Escalation"], ["New Service"]),
    "R13": ("Service Search Path Interception", ["Persistence", "Privilege Escalation"], ["Path Interception"]),
    "R14": ("Debuggers for Accessibility Applications", ["Execution", "Persistence", "Privilege Escalation"], ["Accessibility Features"]),
    "R15": ("Remote PowerShell Sessions", ["Persistence", "Privilege Escalation"], ["New Service"]),
    "R16": ("Windows Remote Management (WinRM)", ["Lateral Movement"], ["Windows Remote Management"]),
    "R17": ("Command Launched from WinLogon", ["Execution", "Persistence", "Privilege Escalation"], ["Accessibility Features"]),
    "R18": ("Host Discovery Commands", ["Discovery"], ["Account Discovery", "Permission Groups", "Local Network Configuration", "System Information", "System Owner/User", "Process Discovery", "System Service Discovery"]),
    "R19": ("Create Remote Process via WMIC", ["Execution"], ["Windows Management Instrumentation"]),
    "R20": ("User Activity from Clearing Event Logs", ["Defense Evasion"], ["Indicator Blocking"]),
    "R21": ("User Activity from Stopping Windows Defensive Services", ["Defense Evasion"], ["Indicator Blocking"]),
    "R22": ("Successful Local Account Login", ["Lateral Movement"], ["Pass the Hash"]),
    "R23": ("Remote Desktop Logon", ["Lateral Movement"], ["Legitimate Credentials"]),
}

# The original WMIC analytic labels its technique with three trailing spaces.
LITERAL_TECHNIQUE_OVERRIDES = {"R19": ["Windows Management Instrumentation   "]}

RULE_IDS = tuple(RULE_LABELS)


def _cmd_spawn() -> Column:
    return proc() & _re("image", "cmd.exe") & _not_re("parent_image", "explorer.exe")


def _row_branches(rule_id: str, profile: str) -> tuple[Column, ...]:
    literal = profile == "literal"
    if rule_id == "R01":
        return (_cmd_spawn(),)
    if rule_id == "R03":
        places = ("C:\\RECYCLER\\", "C:\\SystemVolumeInformation\\", "C:\\Windows\\Tasks\\", "C:\\Windows\\debug\\")
        hit = F.lit(False)
        for p in places:
            hit = hit | _c("image").contains(p)
        return (proc() & hit,)
    if rule_id == "R04":
        return (net() & (_c("destination_port") == 445),)
    if rule_id == "R05":
        return (proc() & _re("image", "at.exe"),)
    if rule_id == "R06":
        dst, src = _c("destination_port") == 3389, _c("source_port") == 3389
        return (net() & ((dst & src) if literal else (dst | src)),)
    if rule_id == "R07":
        return (proc() & _c("command_line").contains(" a "),)
    if rule_id == "R08":
        return (proc() & _re("image", "schtasks.exe"),)
    if rule_id == "R09":
        return (proc() & _re("image", "rundll32.exe") & _not_re("parent_image", "explorer.exe"),)
    if rule_id == "R10":
        return (proc() & _re("image", "powershell.exe") & _not_re("parent_image", "explorer.exe"),)
    if rule_id == "R12":
        shell_parent = _re("image", "services.exe") if literal else _re("parent_image", "services.exe")
        return (proc() & shell_parent & _re("image", "cmd.exe"),)
    if rule_id == "R13":
        if literal:
            return (proc() & _not_re("image", " ") & _not_re("image", "exe"),)
        unquoted = (
            _re("parent_image", "services.exe")
            & ~_c("command_line").startswith('"')
            & _c("command_line").contains(" ")
            & ~_c("image").contains(" ")
            & ~F.lower(_c("command_line")).contains(F.lower(path_basename("image")))
        )
        return (proc() & unquoted,)
    if rule_id == "R14":
        names = "(sethc|utilman|osk|narrator|magnify)\\.exe"
        pattern = "$.* .*" + names if literal else "(?is) .*" + names
        return (proc() & _re("command_line", pattern),)
    if rule_id == "R15":
        return (proc() & _re("image", "wsmprovhost.exe") & _re("parent_image", "svchost.exe"),)
    if rule_id == "R16":
        return (net() & _c("destination_port").isin(5985, 5986),)
    if rule_id == "R17":
        return (proc() & _re("image", "cmd.exe|powershell.exe") & _re("parent_image", "winlogon.exe"),)
    if rule_id == "R18":
        tools = proc() & _re("image", "(hostname|ipconfig|net|quser|qwinsta|systeminfo|tasklist|whoami).exe")
        services = proc() & _re("image", "sc.exe") & _re("command_line", " query| qc")
        return (tools, services) if literal else (tools | services,)
    if rule_id == "R19":
        remote = matches_all("command_line", [" process call create ", " /node:"])
        return (proc() & _re("image", "wmic.exe") & remote,)
    if rule_id == "R20":
        system = (_c("log_name") == SYSTEM) & (_c("event_id") == 104)
        security = (_c("log_name") == SECURITY) & _c("event_id").isin(1100, 1102)
        return (system | security,)
    if rule_id == "R21":
        return (
            (_c("log_name") == SYSTEM)
            & (_c("event_id") == 7036)
            & (_c("param2") == "stopped")
            & _re("param1", "Windows (Defender|Firewall)"),
        )
    if rule_id == "R22":
        base = logon() & (_c("target_user_name") != "ANONYMOUS LOGON") & (_c("auth_package") == "NTLM")
        if literal:
            return (base,)
        local = F.upper(_c("target_domain_name")) == F.upper(host_prefix("host"))
        return (base & (_c("logon_type") == 3) & (_c("level") == "Information") & local,)
    if rule_id == "R23":
        rdp = (_c("logon_type") != 10) if literal else (_c("logon_type") == 10)
        return (logon() & rdp & (_c("level") == "Information") & (_c("auth_package") == "Negotiate"),)
    raise KeyError(rule_id)


def _slice(ts: str) -> Column:
    return F.floor(F.unix_micros(_c(ts)) / F.lit(to_micros(SLICE))).cast("bigint")


def _reg_start(profile: str) -> Column:
    return ((_c("log_name") == SYSMON) if profile == "literal" else proc()) & _re("image", "reg.exe")


def _start_key(guid: str) -> Column:
    return F.concat(F.lit("start:"), _c("host"), F.lit(":"), _c(guid))


def reg_from_shell(profile: str) -> Callable[[DataFrame], DataFrame]:
    """R02: ``reg.exe`` started from a shell that R01 flagged.

    Corrected: a process-creation event whose parent (by process GUID, same
    host, started at most one slice earlier) is an R01 match. Literal: any
    Sysmon event whose ``ParentProcessId`` equals the logging service's process
    id of an R01 match in the same 30-minute slice, on any host; the parent
    keys are reduced to distinct (slice, id) pairs before the semi-join, so a
    common service process id does not multiply rows.
    """

    def run(events: DataFrame) -> DataFrame:
        parents = events.where(_cmd_spawn())
        if profile == "literal":
            kids = events.where(_reg_start(profile))
            keys = parents.select(
                _slice("ts").alias("_slice"), _c("top_process_id").alias("_pid")
            ).where(F.col("_pid").isNotNull()).distinct()
            kids = kids.withColumn("_slice", _slice("ts"))
            cond = (kids["_slice"] == keys["_slice"]) & (kids["parent_process_id"] == keys["_pid"])
            return kids.join(keys, cond, "left_semi").drop("_slice")
        kids = events.where(_reg_start(profile))
        return children_of(kids, parents, within=SLICE, how="left_semi")

    return run


def rpc_mapper() -> Column:
    """A call of the RPC endpoint mapper."""
    return net() & (_c("destination_port") == 135)


def rpc_dynamic() -> Column:
    """A connection between dynamic ports."""
    return net() & (_c("source_port") >= 49152) & (_c("destination_port") >= 49152)


def _pair_key(later: int = 0) -> Column:
    """The address pair with the number of its two minutes, or of ones ``later``."""
    bucket = F.floor(F.unix_micros(_c("ts")) / F.lit(to_micros(TWO_MINUTES))) + F.lit(later)
    return F.concat(F.lit("pair:"), _c("source_ip"), F.lit(">"), _c("destination_ip"), F.lit("@"), bucket.cast("string"))


def _rpc_sides(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return events.where(rpc_mapper()), events.where(rpc_dynamic())


def rpc_activity(profile: str) -> Callable[[DataFrame], DataFrame]:
    """R11: an RPC endpoint-mapper call followed by a dynamic-port connection.

    Corrected: each mapper call (destination port 135) with a connection on
    the same address pair, both ports >= 49152, strictly within two minutes
    after it. Literal: the original bound was cast to a date, so only pairs in
    one 30-minute slice whose follower is before the UTC midnight that starts
    the day of ``m.ts + 2 minutes`` match; one alert per pair.
    """

    def run(events: DataFrame) -> DataFrame:
        mapper, dynamic = _rpc_sides(events)
        if profile == "corrected":
            return has_follower(mapper, dynamic)
        day = to_micros(dt.timedelta(days=1))

        def midnight(ts: str) -> Column:
            soon = F.unix_micros(_c(ts)) + F.lit(to_micros(dt.timedelta(minutes=2)))
            return F.floor(soon / F.lit(day)) * F.lit(day)

        # Only calls of the last two minutes before midnight can have a follower before it.
        mapper = mapper.where(F.unix_micros(_c("ts")) < midnight("ts"))
        kept = followed_by(mapper, dynamic).where(
            (_slice("m_ts") == _slice("e_ts")) & (F.unix_micros(_c("e_ts")) < midnight("m_ts"))
        ).select(_c("m_uid").alias("event_uid"))
        return mapper.join(kept, "event_uid", "inner")

    return run


def builtin_rule(rule_id: str, profile: str = "corrected") -> Rule:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    name, tactics, techniques = RULE_LABELS[rule_id]
    if profile == "literal":
        techniques = LITERAL_TECHNIQUE_OVERRIDES.get(rule_id, techniques)
    corrected = profile == "corrected"
    if rule_id == "R02":
        links = {
            "seeks": F.when(_reg_start(profile), F.array(_start_key("parent_process_guid"))),
            "offers": F.when(_cmd_spawn(), F.array(_start_key("process_guid"))),
        }
        return Rule(rule_id, name, tuple(tactics), tuple(techniques), (SYSMON,), correlate=reg_from_shell(profile), profile=profile,
                    reads=_cmd_spawn() | _reg_start(profile), **(links if corrected else {}))
    if rule_id == "R11":
        links = {
            "seeks": F.when(rpc_mapper(), F.array(_pair_key(), _pair_key(later=1))),
            "offers": F.when(rpc_dynamic(), F.array(_pair_key())),
        }
        return Rule(rule_id, name, tuple(tactics), tuple(techniques), (SYSMON,), correlate=rpc_activity(profile), profile=profile,
                    reads=rpc_mapper() | rpc_dynamic(), **(links if corrected else {}))
    channels = {"R20": (SYSTEM, SECURITY), "R21": (SYSTEM,), "R22": (SECURITY,), "R23": (SECURITY,)}
    return Rule(
        rule_id, name, tuple(tactics), tuple(techniques), channels.get(rule_id, (SYSMON,)),
        branches=_row_branches(rule_id, profile), profile=profile,
    )


def builtin_rules(profile: str = "corrected", rule_ids: tuple[str, ...] = RULE_IDS) -> list[Rule]:
    return [builtin_rule(r, profile) for r in rule_ids]


def custom_rule(
    rule_id: str,
    tactics: list[str],
    techniques: list[str],
    predicate: Column | str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    channels: tuple[str, ...] | None = None,
    duration: dt.timedelta = SLICE,
    name: str = "",
    profile: str = "corrected",
    reads: Column | None = None,
) -> Rule:
    """A user's own analytic, run and tagged like the built-in ones.

    Give either a row ``predicate`` (a ``Column`` or SQL text over normalised
    event columns), which joins the single pass of the row rules, or a
    ``transform`` from normalised events to the matching events. ``channels``
    narrows the scan; ``None`` reads every channel. ``reads`` tells which events a
    ``transform`` can need, so that no others are kept for it.
    """
    if (predicate is None) == (transform is None):
        raise ValueError("give exactly one of predicate and transform")
    chans = channels if channels is not None else ()
    if predicate is not None:
        pred = F.expr(predicate) if isinstance(predicate, str) else predicate
        return Rule(rule_id, name, tuple(tactics), tuple(techniques), chans, branches=(pred,), duration=duration, profile=profile)
    return Rule(rule_id, name, tuple(tactics), tuple(techniques), chans, correlate=transform, duration=duration, profile=profile, reads=reads)
