"""Jobs for the stock deliveries and the quote history."""
