"""Generic distributed operators the reports build on: ranking, hierarchy walks, audits."""
