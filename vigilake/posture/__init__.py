"""Resource exposure analysis based on settings, firewall rules, usage and change history."""
