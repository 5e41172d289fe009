"""Parse an XSD into per-element constraint models for validation.

Conversion needs only a schema's inline columns (see ``sources.xsd``). This module also resolves named types,
references, groups, extensions and restrictions. Unsupported constructs are reported, never silently ignored.

Each declaration has one model, however many paths reach it, so shared and recursive types are supported.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from dictdock.sources.xsd_content import (
    ANY_NAME,
    EMPTY_SEQUENCE,
    Term,
    group,
    repeat_term,
)

ANY_TYPE = "anyType"

_MODEL_GROUP_TAGS = ("sequence", "choice", "all", "group")


class ChildDeclaration(NamedTuple):
    """A child element. Children of equal ``rank`` are unordered; those in one ``choice`` are mutually exclusive."""

    name: str
    rank: int
    min_occurs: int
    max_occurs: int | None
    choice: int | None = None
    choice_required: bool = False


@dataclass
class ElementModel:
    """The constraints of one element declaration. A leaf has a built-in ``xsd_type`` and ``children`` set to None.

    Each entry in ``facets`` pairs a facet name with its values from one restriction step. ``below`` maps each child's
    name to its model index. ``is_intricate`` is set when per-child ranks and occurrence bounds cannot express the
    content model: ``children`` then carry no constraints, and validation uses ``content``. ``is_open`` is set when
    undeclared children are allowed.
    """

    name: str
    max_occurs: int | None = 1
    xsd_type: str = ANY_TYPE
    facets: list[tuple[str, list[str]]] = field(default_factory=list)
    children: list[ChildDeclaration] | None = None
    unsupported: list[str] = field(default_factory=list)
    is_mixed: bool = False
    is_nillable: bool = False
    has_default: bool = False
    is_intricate: bool = False
    is_open: bool = False
    content: Term = EMPTY_SEQUENCE
    below: dict[str, int] = field(default_factory=dict)


def parse_element_models(xsd_text: str | None) -> list[ElementModel]:
    """Return models for the schema's first element and its descendants, or an empty list if parsing fails."""
    try:
        return list(_Resolver(ElementTree.fromstring(xsd_text or "")).models())
    except (ElementTree.ParseError, RecursionError, ValueError):
        return []


class _Resolver:
    def __init__(self, document: Element):
        self._named = {
            (_local_tag(node), node.get("name")): node
            for node in _content_children(document)
        }
        self._roots = [
            node
            for node in _content_children(document)
            if _local_tag(node) == "element"
        ][:1]

    def models(self) -> Iterator[ElementModel]:
        queue = [(node, ElementModel(_element_name(node))) for node in self._roots]
        model_indexes = {}
        for node, model in queue:
            node, declarations = self._referenced(node, model), {}
            if node is not None:
                self._apply_element(node, model, declarations)
            if model.is_intricate and model.children:
                model.children = [
                    ChildDeclaration(child.name, 0, 0, None) for child in model.children
                ]
            for child in model.children or ():
                declaration = declarations[child.name]
                model.below[child.name] = model_indexes.setdefault(
                    (declaration, child.max_occurs), len(queue)
                )
                if model.below[child.name] == len(queue):
                    queue.append(
                        (declaration, ElementModel(child.name, child.max_occurs))
                    )
            yield model

    def _referenced(self, node: Element, model: ElementModel) -> Element | None:
        if "ref" not in node.attrib:
            return node
        target = self._named.get((_local_tag(node), _strip_prefix(node.get("ref"))))
        if target is None:
            model.unsupported.append(f"the reference {node.get('ref')}")
        return target

    def _apply_element(
        self, node: Element, model: ElementModel, declarations: dict[str, Element]
    ) -> None:
        self._apply_type(node.get("type"), model, declarations)
        self._apply_parts(node, model, declarations)
        if "fixed" in node.attrib:
            model.facets.append(("enumeration", [node.get("fixed")]))
        if "substitutionGroup" in node.attrib:
            model.unsupported.append("substitutionGroup")
        model.is_nillable = node.get("nillable") in ("true", "1")
        model.has_default = "default" in node.attrib or "fixed" in node.attrib

    def _apply_type(
        self,
        type_name: str | None,
        model: ElementModel,
        declarations: dict[str, Element],
    ) -> None:
        keys = ("simpleType", _strip_prefix(type_name)), (
            "complexType",
            _strip_prefix(type_name),
        )
        definitions = [self._named[key] for key in keys if key in self._named]
        if definitions:
            self._apply(definitions[0], model, declarations)
        elif type_name:
            model.xsd_type, model.children = _strip_prefix(type_name), None

    def _apply_parts(
        self, node: Element, model: ElementModel, declarations: dict[str, Element]
    ) -> None:
        for child in _content_children(node):
            if "value" not in child.attrib:
                self._apply(child, model, declarations)

    def _apply(
        self, node: Element, model: ElementModel, declarations: dict[str, Element]
    ) -> None:
        tag = _local_tag(node)
        if tag in _MODEL_GROUP_TAGS:
            model.children = model.children or []
            model.content = group("sequence", [model.content, self._term(node)])
            self._add_particle(node, model, declarations)
        elif tag in ("restriction", "extension"):
            self._apply_type(node.get("base"), model, declarations)
            if tag == "restriction" and model.content != EMPTY_SEQUENCE:
                model.children, model.content, model.is_open = [], EMPTY_SEQUENCE, False
                declarations.clear()
            self._apply_parts(node, model, declarations)
            facets = [
                (_local_tag(child), child.get("value"))
                for child in _content_children(node)
                if "value" in child.attrib
            ]
            model.facets += (
                (facet, [value for name, value in facets if name == facet])
                for facet in dict(facets)
            )
        elif tag in ("simpleType", "complexType", "simpleContent", "complexContent"):
            model.children = [] if tag.startswith("complex") else None
            model.is_mixed |= node.get("mixed") in ("true", "1")
            self._apply_parts(node, model, declarations)
        else:
            model.unsupported.append(f"xs:{tag}")

    def _term(self, node: Element) -> Term:
        """Build the content model term for a particle. An unresolved group reference matches any content."""
        tag = _local_tag(node)
        if tag not in _MODEL_GROUP_TAGS:
            return repeat_term(
                _element_name(node) if tag == "element" else ANY_NAME,
                *_parse_occurs(node),
            )
        group_node = (
            self._named.get((tag, _strip_prefix(node.get("ref"))))
            if "ref" in node.attrib
            else node
        )
        if group_node is None:
            return repeat_term(ANY_NAME, 0, None)
        group_term = group(
            "sequence" if tag == "group" else tag,
            map(self._term, _content_children(group_node)),
        )
        return repeat_term(group_term, *_parse_occurs(node))

    def _add_particle(
        self, node: Element, model: ElementModel, declarations: dict[str, Element]
    ) -> None:
        """Add a particle's elements, setting ``is_intricate`` if ranks and occurrence bounds cannot express it."""
        min_occurs, max_occurs = _parse_occurs(node)
        tag, rank = _local_tag(node), len(model.children)
        if tag == "element":
            self._add_child(node, model, declarations, rank, min_occurs, max_occurs)
            return
        if (
            tag not in _MODEL_GROUP_TAGS
            or (node := self._referenced(node, model)) is None
        ):
            model.unsupported.append(f"xs:{tag}")
            model.is_intricate = model.is_open = True
            return
        members = _content_children(node)
        is_flat = max_occurs == 1 and all(
            _local_tag(member) == "element" for member in members
        )
        if is_flat and (tag == "choice" or (tag == "all" and min_occurs)):
            is_required = min_occurs > 0 and all(
                _parse_occurs(member)[0] for member in members
            )
            for member in members:
                choice_args = (rank, is_required) if tag == "choice" else ()
                self._add_child(
                    member,
                    model,
                    declarations,
                    rank,
                    *_parse_occurs(member),
                    *choice_args,
                )
            return
        model.is_intricate |= tag in ("choice", "all") or (min_occurs, max_occurs) != (
            1,
            1,
        )
        for member in members:
            self._add_particle(member, model, declarations)

    @staticmethod
    def _add_child(
        node: Element,
        model: ElementModel,
        declarations: dict[str, Element],
        *constraints: int | None,
    ) -> None:
        child = ChildDeclaration(_element_name(node), *constraints)
        if child.name in declarations:
            model.is_intricate = True
        else:
            declarations[child.name] = node
            model.children.append(child)


def _content_children(node: Element) -> list[Element]:
    return [child for child in node if _local_tag(child) != "annotation"]


def _local_tag(node: Element) -> str:
    return node.tag.rpartition("}")[2]


def _strip_prefix(name: str | None) -> str:
    return (name or "").rpartition(":")[2]


def _element_name(node: Element) -> str:
    return _strip_prefix(node.get("name") or node.get("ref")).lower()


def _parse_occurs(node: Element) -> tuple[int, int | None]:
    max_occurs = node.get("maxOccurs", "1")
    return min(int(node.get("minOccurs", "1")), 2**62), (
        None if max_occurs == "unbounded" else min(int(max_occurs), 2**62)
    )
