"""Jobs for the employee table."""
