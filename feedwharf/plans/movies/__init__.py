"""Jobs for the movie deliveries and the movie table."""
