"""Jobs for link validity periods, hierarchies and connected groups."""
