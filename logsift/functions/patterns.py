"""Text patterns that recognise SSH and Windows authentication events.

All patterns are Java regular expressions used with ``regexp_extract`` /
``rlike``: they are searched for (not anchored), greedy and case-sensitive.
Unless noted, the value of interest is capture group 1.
"""

# SSH: the leftmost of these phrases in the body decides the event kind.  At
# one position the longer phrase wins, which the alternation order ensures.
SSH_MARKER = r"(Accepted|session closed|Failed password for invalid user|Failed password)"
# Phrase that sends an sshd event to the command parser.
SSH_COMMAND_PHRASE = "attempting to execute command"

# SSH captures: method, user, optional source address (groups 1, 2, 3).
SSH_ACCEPT = r"Accepted (\S+) for (\S+)(?: from (\S+))?"
SSH_FAILURE = r"Failed (\S+) for (\S+)(?: from (\S+))?"
SSH_INVALID_USER = r"Failed (\S+) for invalid user (\S+)(?: from (\S+))?"
SSH_LOGOUT = r"session closed for user (\S+)"
# User (group 1) and command text (group 2); \z is the very end of the body.
SSH_COMMAND = r"User (\S+) attempting to execute command (.*) on command line\z"

# Windows domain-controller (security log) captures.
DC_LOGIN_USR = r"New Logon.*Account Name:([a-zA-Z0-9][^\s$]+)"
DC_FAILURE_USR = r"Account For Which Logon Failed:.*Account Name:(\S+)"
DC_LOGOFF_USR = r"User Logoff:\s*User Name:([-.a-zA-Z0-9]+)\$"
DC_IP = r"Source Network Address:\s?(\d+\.\d+\.\d+\.\d+)"
DC_WORKSTATION = r"Network Information: Workstation Name:(\S+)"
DC_LOGON_ID = r"New Logon:.*Logon ID:(0x[0-9a-fA-F]+)"

# Windows terminal-server captures.
TS_LOGIN_USR = r"Successful\s+\S*\s*Logon:\s*User Name:(\S+)"
TS_USR = r"User Name:([^\s$]+)"
TS_IP = r"Source Network Address:(\S+)"
TS_WORKSTATION = r"Workstation Name:(\S+)"
TS_LOGON_ID = r"Logon ID:\(0x0,([^)]+)\)"

# Program name at the start of a body that arrived without program headers.
PROGRAM = r"(\S*):"

# Literal body phrases that select a Windows branch.
WIN_LOGIN_OK = "An account was successfully logged on"
WIN_LOGIN_KO = "An account failed to log on"
WIN_BLANK_WORKSTATION = "Network Information: Workstation Name: "
WIN_NO_ADDRESS = ("Source Network Address:-", "Source Network Address: -")
WIN_TS_LOGIN = ("Successful Logon", "Successful Network Logon")
WIN_TS_LOGOFF = "User Logoff"
WIN_TS_FAILURE = "Logon Failure"

# Defaults of the configurable literals.
DEFAULT_TEST_ACCOUNT = "sambatestCS"
DEFAULT_KEYWORD = "google"
DEFAULT_SENSOR = "csl"
DEFAULT_ALERT_VALUE = "Monitoring"
DEFAULT_PROBE_RULE = "MONITORING-patterns"

# Header values that route an event: Windows security log, SSH daemon.
WINDOWS_VALUE = "NT"
SSHD_VALUE = "sshd"
# Header keys an event needs to enter the login path.
ENVELOPE_KEYS = ("host", "timestamp", "syslogtag")

# Whole-text shape of a send timestamp: ISO-8601 with 1-9 fraction digits
# and a mandatory zone (Z or +HH:MM / -HH:MM).
SEND_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
SEND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
