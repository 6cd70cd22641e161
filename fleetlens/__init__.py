"""fleetlens: Spark analytics for endpoint application-allowlisting servers.

Reports over hosts, file inventories, agent events, custom rules and server
settings, written as lazy DataFrame functions (see ``fleetlens.plans``).
"""
