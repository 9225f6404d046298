"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import permutations, takewhile
from xml.etree.ElementTree import Element, SubElement

_IMPLIED_END_TAGS = {"tr": ("td", "tr"), "td": ("td",)}


class _HTMLTreeParser(HTMLParser):
    """Build an element tree using the standard library's HTML tokenizer."""

    def __init__(self, body):
        super().__init__()
        self.root = Element("page")
        self._open = [self.root]
        self.feed(body or "")

    def handle_starttag(self, tag, attrs):
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._open.pop()
        self._open.append(SubElement(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        while any(element.tag == tag for element in self._open):
            if (element := self._open.pop()).tag == tag:
                element.set("closed", "yes")
                break

    def handle_data(self, data):
        SubElement(self._open[-1], "text").text = data


def _text(element):
    return "".join(element.itertext())


def parse_releases(body):
    """Return ``(id, name, type, year, review, url)`` for each valid row of a discography page."""
    page = _HTMLTreeParser(body).root
    if page.find(".//table[@closed]") is None:
        return []
    rows = [
        (row.find("td[1]//a[@href]"), row.findall("td")) for row in page.iter("tr")
    ][1:]
    return [
        (
            int(match[1]),
            _text(link),
            *map(_text, cells[1:3]),
            _text(cells[3]).strip(),
            match[0],
        )
        for link, cells in takewhile(lambda row: row[0] is not None, rows)
        if len(cells) >= 4
        and (match := re.fullmatch(r".*/([0-9]{1,18})", link.get("href")))
    ]


def parse_tracks(body):
    """Return ``(name, number, length)`` for each track, or None if the album page is unparseable."""
    table = _HTMLTreeParser(body).root.find(".//table[@class='display table_lyrics']")
    if table is None or not table.get("closed"):
        return None
    tracks = []
    for row in table.iter("tr"):
        cells = [_text(cell).strip() for cell in row.findall("td")]
        if len(cells) >= 3 and {"even", "odd"} & set(row.get("class", "").split()):
            number = (
                int(cells[0].rstrip("."))
                if re.fullmatch(r"[0-9]{1,9}\.?", cells[0])
                else None
            )
            tracks.append(
                (cells[1].replace("\n", " ") or None, number, cells[2] or None)
            )
    return tracks


def latest_bodies(responses):
    sorted_responses = sorted(responses, key=lambda row: row[1])
    return {url: body for url, _, status, body, _ in sorted_responses if status == 200}


def extract_albums(bands, responses):
    bodies = latest_bodies(responses)
    url_template = "https://catalog.example/band/discography/id/{}/tab/all"
    return [
        (band_id, name, *release)
        for band_id, name, *_ in bands
        for release in parse_releases(bodies.get(url_template.format(band_id)))
    ]


def extract_new_tracks(albums, tracks, responses):
    bodies = latest_bodies(responses)
    ingested_urls = {track[4] for track in tracks}
    pending_albums = {
        (*album[:4], album[7]) for album in albums if album[7] not in ingested_urls
    }
    return [
        album + track
        for album in pending_albums
        for track in parse_tracks(bodies.get(album[4])) or []
    ]


def find_failed_albums(albums, tracks, previous_failures, responses):
    bodies = latest_bodies(responses)
    ingested_urls = {track[4] for track in tracks}
    requested_urls = {row[0] for row in responses}
    candidates = {
        (*album[:4], album[7]) for album in albums if album[7] in requested_urls
    }
    return [
        album
        for album in candidates | set(previous_failures)
        if album[4] not in ingested_urls and parse_tracks(bodies.get(album[4])) is None
    ]


def sets_by_key(pairs):
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return dict(values_by_key)


def build_cooccurrence_graph(groups):
    """Build an adjacency map weighted by the number of groups each pair of members shares."""
    graph = defaultdict(Counter)
    for group in groups:
        for src, dst in permutations(group, 2):
            graph[src][dst] += 1
    return dict(graph)


def shortest_distances(graph, source):
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for neighbour in graph.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def pagerank(graph, iterations):
    weighted_degrees = {node: sum(edges.values()) for node, edges in graph.items()}
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(iterations):
        contributions = {node: scores[node] / weighted_degrees[node] for node in graph}
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(contributions[neighbour] * edges[neighbour] for neighbour in edges)
            for node, edges in graph.items()
        }
    return [(node, weighted_degrees[node], score) for node, score in scores.items()]


def core_numbers(graph):
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(remaining & graph[node].keys()) <= k
        }
        cores |= dict.fromkeys(low_degree_nodes, k)
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return cores


def modularity(graph, labels):
    volumes, internal_weight = Counter(), 0
    for node, edges in graph.items():
        volumes[labels[node]] += sum(edges.values())
        internal_weight += sum(
            weight
            for neighbour, weight in edges.items()
            if labels[neighbour] == labels[node]
        )
    total_weight = sum(volumes.values())
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def jaccard(left, right):
    return len(left & right) / len(left | right)
